"""Flattening of odd redemption documents built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.plans.redemptions import flatten_documents
from feedwright.sources.landing import json_object


def test_flatten_keeps_json_text_and_survives_non_object_elements(spark):
    # Made-up documents: a numeric member id, a nested partner, a scalar element, a JSON null,
    # an object where an array belongs, a null array, and an escaped tab.
    docs = [
        '{"member_id":7,"redemptions":[{"txn_id":"A","miles_redeemed":0.4,"partner":{"x":1}},5,{"status":null}]}',
        '{"redemptions":[{"txn_id":"B","miles_redeemed":"500.5","partner":"Orbit\\tMiles","extra":1}]}',
        '{"redemptions":{"txn_id":"C"}}',
        '{"redemptions":null}',
        '{"member_id":"1","redemptions":[]}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "line string").select(
        F.try_parse_json("line").alias("doc"),
        F.lit(None).cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.lit("f").alias("source_file_name"),
        F.monotonically_increasing_id().alias("source_file_row_number"),
    )
    got = [
        (r["txn_id"], r["member_id"], r["partner"], r["miles_redeemed"], r["status"], r["array_position"])
        for r in flatten_documents(df).orderBy("source_file_row_number", "array_position").collect()
    ]
    assert got == [
        ("A", "7", '{"x":1}', "0.4", None, 0),
        (None, "7", None, None, None, 1),
        (None, "7", None, None, None, 2),
        ("B", None, "Orbit\tMiles", "500.5", None, 0),
    ]


def test_only_single_json_objects_are_documents(spark):
    # Made-up lines: truncated upload, trailing junk, an array, a duplicate key, padding.
    lines = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '[1]', '{"a":1,"a":2}', '{"mem', '#### partial upload', '']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(json_object(F.col("line")).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, False]
