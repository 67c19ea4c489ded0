"""Intermediate tables in the folder that all executors share, and numbers that tell rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import stored

_MARK = "tells_rows_apart"


def numbered(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """The documents with a number of their own per row, in the order of their keys, null keys last, and the
    name of the column that holds it.

    The name is one that the table does not have yet. The column is marked, also in files written from it,
    so a table that is numbered already stays as it is. Numbers are written before they are used, as Spark
    may give others when it computes them again.
    """
    for field in docs.schema:
        if field.metadata.get(_MARK):
            return docs, field.name
    name, taken = "row_number", {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    number = F.monotonically_increasing_id().alias(name, metadata={_MARK: True})
    return stored(docs.orderBy(F.asc_nulls_last(key), F.xxhash64(text)).select("*", number), "numbered"), name
