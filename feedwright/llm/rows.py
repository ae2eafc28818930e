"""Verdicts per row, for tables whose documents may share an id or have none."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import unused_name
from feedwright.operators.numbering import number_consecutively
from feedwright.session import checkpoint

#: Bits of a row's number that hold its place in its file.
_PLACE_BITS = 40


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """`docs` with a number per row, `name`, made of the row's file and its place there."""
    file, place, number = (unused_name(docs, c) for c in ("_file", "_place", "_number"))
    rows = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    files = number_consecutively(rows.select(file).distinct(), [F.col(file)], number, start=0)
    return rows.join(files, file).withColumn(name, F.shiftleft(number, _PLACE_BITS) + F.col(place)).drop(file, number, place)


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs` that `judge` keeps, with their columns as given.

    `judge` takes the documents and returns doc_id and kept. It sees a number of its own for every
    row in place of doc_id. Such a number stays the same however often and in whatever splits the
    table is read, so nothing has to be stored to keep it. Documents that don't come straight from
    files are stored first.
    """
    row = unused_name(docs, "_row")
    try:
        rows = _numbered(docs, row)
    except AnalysisException:
        rows = _numbered(checkpoint(docs), row)
    rejected = judge(rows.withColumn("doc_id", F.col(row)).drop(row)).where("not kept")
    return rows.join(rejected.select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)
