"""The delivered input tables of the loyalty feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

TABLE_NAMES = (
    "feed_files",
    "member_lines",
    "redemption_lines",
    "country_aliases",
    "load_history",
    "redemption_txn_state",
)


@dataclass(frozen=True)
class FeedTables:
    """Inputs of one pipeline run.

    feed_files          one row per delivered file: path, feed, source system, dates, load run
    member_lines        one row per physical line of a member file
    redemption_lines    one row per physical line of a redemption file
    country_aliases     alias seed: raw_country_code -> standard_country_code, country_name
    load_history        audit rows written by earlier loader runs
    redemption_txn_state  merged redemption feed stored by the last transform run (older layout)
    """

    feed_files: DataFrame
    member_lines: DataFrame
    redemption_lines: DataFrame
    country_aliases: DataFrame
    load_history: DataFrame
    redemption_txn_state: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FeedTables":
        """Read the six tables stored as `<folder>/<name>.parquet`."""
        return cls(**{name: spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLE_NAMES})

    def with_files(self, condition: Column) -> "FeedTables":
        """The same inputs seeing only the listed files that satisfy `condition`."""
        return replace(self, feed_files=self.feed_files.where(condition))

    def restricted_to(self, files: DataFrame) -> "FeedTables":
        """The same inputs with `files` as the file listing."""
        return replace(self, feed_files=files)

    def with_state(self, state: DataFrame) -> "FeedTables":
        return replace(self, redemption_txn_state=state)
