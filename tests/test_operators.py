"""Generic operators on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators.latest import latest_per_key, merge_latest
from feedwright.operators.merge import conform, upsert
from feedwright.operators.numbering import number_consecutively
from feedwright.operators.rules import Rule, RuleSet
from feedwright.operators.skew import hot_keys, join_dimension


def test_rules_route_rows_three_ways_and_join_failed_codes(spark):
    df = spark.createDataFrame([(1, "a"), (-1, "a"), (1, None), (-1, "z"), (None, None)], "x int, s string")
    rules = RuleSet(
        [
            Rule("R01:X_POSITIVE", F.coalesce(F.col("x") > 0, F.lit(False))),
            Rule("R02:S_KNOWN", F.col("s").isin("a", "b")),
        ]
    )
    routed = rules.route(df).select("routing", RuleSet.reason(F.col("failed_rules")).alias("r"))
    assert [tuple(r) for r in routed.collect()] == [
        ("clean", ""),
        ("quarantined", "R01:X_POSITIVE"),
        ("unrouted", ""),
        ("quarantined", "R01:X_POSITIVE | R02:S_KNOWN"),
        ("quarantined", "R01:X_POSITIVE"),
    ]


def test_failures_by_counts_each_rule_per_group(spark):
    df = spark.createDataFrame([("f1", -1), ("f1", 2), ("f2", 3)], "f string, x int")
    rules = RuleSet([Rule("R01:X_POSITIVE", F.col("x") > 0)])
    got = sorted(tuple(r) for r in rules.failures_by(df, ["f"]).collect())
    assert got == [("f1", "R01:X_POSITIVE", 1, 2)]


def test_latest_per_key_keeps_one_row_per_key_with_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 5, 2), ("k", 5, 3), ("j", None, 4)], "k string, d int, t int")
    got = latest_per_key(df, ["k"], [F.desc_nulls_last("d"), F.desc("t")])
    assert sorted(tuple(r) for r in got.collect()) == [("j", None, 4), ("k", 5, 3)]


def test_merge_latest_is_idempotent_and_order_independent(spark):
    stored = spark.createDataFrame([("a", 1, "old"), (None, 1, "x")], "id string, ts int, v string")
    batch1 = spark.createDataFrame([("a", 2, "new"), ("b", 2, "b1"), (None, 2, "y")], "id string, ts int, v string")
    batch2 = spark.createDataFrame([("a", 0, "older"), ("b", 3, "b2")], "id string, ts int, v string")
    order = [F.desc("ts"), F.desc("v")]
    stepwise = merge_latest(merge_latest(stored, batch1, "id", order), batch2, "id", order)
    at_once = merge_latest(stored, batch1.unionByName(batch2), "id", order)
    again = merge_latest(stepwise, batch2, "id", order)
    def rows(d):
        return sorted((tuple(r) for r in d.collect()), key=str)

    assert rows(stepwise) == rows(at_once) == rows(again)
    assert rows(stepwise) == sorted([("a", 2, "new"), ("b", 3, "b2"), (None, 1, "x"), (None, 2, "y")], key=str)

def test_upsert_replaces_matching_keys_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("c", 2), (None, 2)], "k string, v int")
    got = sorted((tuple(r) for r in upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([("a", 2), ("b", 1), ("c", 2), (None, 1), (None, 2)], key=str)


def test_conform_adds_missing_columns_and_drops_others(spark):
    df = spark.createDataFrame([("1", "legacy")], "a string, old string")
    got = conform(df, [("a", "int"), ("b", "string")])
    assert got.columns == ["a", "b"] and tuple(got.first()) == (1, None)


def test_number_consecutively_matches_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")
    )
    numbered = number_consecutively(df.repartition(5), [F.desc("g"), F.asc("k")], start=11)
    rows = sorted((r["g"], r["k"], r["position"]) for r in numbered.collect())
    expected = sorted(
        (g, k, 11 + i)
        for i, (g, k) in enumerate(sorted(((r["g"], r["k"]) for r in df.collect()), key=lambda t: (-t[0], t[1])))
    )
    assert rows == expected


def test_join_dimension_equals_plain_join_with_a_hot_key(spark):
    facts = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id"),
    )
    dim = spark.createDataFrame([("hot", "H")] + [(str(i), f"v{i}") for i in range(0, 40)], "k string, v string")
    assert [r["k"] for r in hot_keys(facts, "k", 0.1).collect()] == ["hot"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(tuple(r) for r in join_dimension(facts, dim, "k", how, 0.1).select(sorted(facts.join(dim, "k", how).columns)).collect())
        want = sorted(tuple(r) for r in facts.join(dim, "k", how).select(sorted(facts.join(dim, "k", how).columns)).collect())
        assert got == want, how
