"""The member attributes as SQL functions, for users who write Spark SQL over the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DOB = "lpad(trim(dob_text), 8, '0')"

# Each body is the SQL form of the Column function of the same name in this package.
SQL_FUNCTIONS = {
    "parse_compact_date": (
        "text STRING", "DATE",
        "CASE WHEN text RLIKE '^[0-9]{8}$' AND substr(text, 1, 4) <> '0000' "
        "THEN try_to_date(text, 'yyyyMMdd') END",
    ),
    "member_age": (
        "dob_text STRING, as_of DATE", "INT",
        f"CASE WHEN {_DOB} RLIKE '^[0-9]{{8}}$' AND substr({_DOB}, 5, 4) <> '0000' "
        f"THEN CAST(year(as_of) - year(try_to_date({_DOB}, 'MMddyyyy')) AS INT) END",
    ),
    "stale_member_flag": (
        "last_flight DATE, as_of DATE", "STRING",
        "CASE WHEN datediff(as_of, last_flight) > 90 THEN 'Y' "
        "WHEN last_flight IS NOT NULL THEN 'N' END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the functions as temporary SQL functions of the session; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
