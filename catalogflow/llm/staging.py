"""Cutting a plan: small intermediate tables that several later steps read."""

from pyspark.sql import DataFrame

from catalogflow.session import checkpoint_root


def settled(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, where a lost executor can't lose them."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
