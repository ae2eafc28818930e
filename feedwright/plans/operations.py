"""Operational views of the raw feeds: file shape, repeated deliveries and health per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import field, split_fields, trim_spaces

MIN_DATA_FIELDS = 12
MAX_DATA_FIELDS = 13


def member_line_shape(member_lines: DataFrame) -> DataFrame:
    """Per member file: counts of header, data, trailer and other lines, and short or long data lines."""
    fields = split_fields(F.col("line"))
    typed = member_lines.select(
        "file_path",
        "line_number",
        F.size(fields).alias("_fields"),
        trim_spaces(field(fields, 2)).alias("_type"),
    )
    kind = F.col("_type")
    data = kind == F.lit("D")
    return typed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(kind == F.lit("H")).alias("header_lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(kind == F.lit("T")).alias("trailer_lines"),
        F.count_if(~F.coalesce(kind.isin("H", "D", "T"), F.lit(False))).alias("other_lines"),
        F.count_if(data & (F.col("_fields") < MIN_DATA_FIELDS)).alias("short_lines"),
        F.count_if(data & (F.col("_fields") > MAX_DATA_FIELDS)).alias("long_lines"),
        F.coalesce(
            F.max((F.col("line_number") == 1) & F.coalesce(kind == F.lit("H"), F.lit(False))),
            F.lit(False),
        ).alias("first_line_is_header"),
    )


def base_name(path) -> F.Column:
    return F.substring_index(path, "/", -1)


def repeated_file_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Base names delivered more than once, and whether all deliveries hold exactly the same lines.

    Content is compared exactly: the lines of the repeated files are grouped by (base name,
    line number); the deliveries are identical when every such group has one line from each
    delivery and a single text. Only lines of repeated files are shuffled.
    """
    deliveries = files.select("file_path", "delivered_at", base_name(F.col("file_path")).alias("base_name"))
    groups = deliveries.groupBy("base_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.array_sort(F.collect_list("file_path")).alias("paths"),
    ).where(F.col("deliveries") > 1)
    repeated = deliveries.join(groups.select("base_name", "deliveries"), "base_name")
    per_line = (
        lines.join(repeated.select("file_path", "base_name", "deliveries"), "file_path")
        .groupBy("base_name", "line_number")
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.first("deliveries").alias("deliveries"),
            (F.min("line") == F.max("line")).alias("_same_text"),
        )
    )
    differing = per_line.where(
        (F.col("_copies") != F.col("deliveries")) | ~F.col("_same_text")
    ).select("base_name").distinct().withColumn("_differs", F.lit(True))
    return groups.join(differing, "base_name", "left").select(
        "base_name",
        "deliveries",
        "first_delivered_at",
        "last_delivered_at",
        "paths",
        F.col("_differs").isNull().alias("identical_content"),
    )


def delivered_late() -> Column:
    """Whether a listed file came after 06:00 on the day after its business date."""
    return F.col("delivered_at") > F.date_add("file_date", 1).cast("timestamp_ntz") + F.expr("INTERVAL 6 HOURS")


def resent() -> Column:
    """Whether a listed file is a repeated delivery."""
    return F.col("file_path").contains("/resend/")


def feed_health_by_source(file_stats: DataFrame) -> DataFrame:
    """Per (source_system, feed): listed, empty, late and resent files, lines, rejects and landed rows."""
    return file_stats.groupBy("source_system", "feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lines") == 0).alias("empty_files"),
        F.count_if(delivered_late()).alias("late_files"),
        F.count_if(resent()).alias("resent_files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("rows_rejected").cast("bigint").alias("rejected_lines"),
        F.sum("rows_loaded").cast("bigint").alias("landed_rows"),
    )
