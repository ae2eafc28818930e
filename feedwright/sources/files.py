"""Landing straight from raw feed files: exact line numbers, then the same landing as for line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.sources.landing import land_member_lines, land_redemption_lines, rejected_redemption_lines
from feedwright.sources.lines import read_numbered_lines


def land_member_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Member landing rows for the listed member files found below `root` (paths relative to root)."""
    return land_member_lines(read_numbered_lines(spark, root), files.where(F.col("feed") == "member"))


def land_redemption_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Redemption landing rows for the listed redemption files found below `root`."""
    return land_redemption_lines(
        read_numbered_lines(spark, root), files.where(F.col("feed") == "redemption")
    )


def rejected_redemption_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the redemption files below `root` that are not one JSON object."""
    return rejected_redemption_lines(read_numbered_lines(spark, root))
