"""Spark-native product-catalog engine.

Reads landed product-feed pages of many web stores, normalises the nested
products into one flat catalog row each, embeds new products and keeps a
shared catalog table in step with every store's latest feed snapshot.

Every operator is a ``DataFrame -> DataFrame`` transformation built on the
public Spark API; the heavy lifting runs inside Spark's JVM (JSON/VARIANT
parsing, higher-order array functions, joins and aggregations).
"""

__all__ = ["session", "tables"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers that run on executors (the HTML fallback, model encoders)
# are shipped with the task by value, so workers need no installed copy of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
