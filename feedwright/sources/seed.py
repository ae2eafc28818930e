"""Reference (seed) tables kept as small CSV files with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTRY_ALIAS_SCHEMA = "raw_country_code string, standard_country_code string, country_name string"


def read_seed_csv(spark: SparkSession, path: str, schema: str = COUNTRY_ALIAS_SCHEMA) -> DataFrame:
    """Read a seed CSV with a header line and the declared schema; nothing is inferred."""
    return spark.read.option("header", "true").option("mode", "FAILFAST").schema(schema).csv(path)
