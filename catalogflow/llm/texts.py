"""Column functions that read whole texts on the executors, one Arrow batch after another."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# ASCII white space: what bytes.split() splits on.
WHITE_SPACE = " \t\n\r\x0b\x0c"


# Texts are handed on in portions of about so many characters.
PORTION = 1 << 20


def portions(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


def per_portion(returns: str, start: Callable[[], Callable[[list[str]], Iterable[tuple[Any, ...]]]]) -> Callable[[Column], Column]:
    """A function from a text column to a struct column with the fields ``returns``.

    ``start`` runs once per task and gives the function that reads a list of
    whole texts. A null text is read as an empty one. Rows keep their other
    columns inside Spark, so names there can't clash with the fields.
    """
    schema = StructType.fromDDL(returns)
    names, kind = schema.names, to_arrow_type(schema)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        many = start()
        # Results leave portion by portion, so a task never holds those of a whole batch.
        for batch in batches:
            for texts in portions(batch):
                yield pa.array([dict(zip(names, row)) for row in many(texts)], type=kind)

    return F.arrow_udf(read, schema)


def per_text(returns: str, start: Callable[[], Callable[[str], tuple[Any, ...]]]) -> Callable[[Column], Column]:
    """As ``per_portion``, for work on one text at a time."""
    def start_portions():
        one = start()
        return lambda texts: map(one, texts)

    return per_portion(returns, start_portions)
