"""The sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from feedwright import jobs
from tests.conftest import data_dir


def test_distinct_member_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    fact = jobs.fct_member_redemptions(spark, folder)
    exact = {r["member_country"]: (r["m"], r["n"]) for r in fact.groupBy("member_country").agg(
        F.count_distinct("member_id").alias("m"), F.count(F.lit(1)).alias("n")).collect()}
    for r in jobs.approx_redeeming_members_by_country(spark, folder).collect():
        members, rows = exact[r["member_country"]]
        assert r["transactions"] == rows
        assert abs(r["approx_members"] - members) <= 0.05 * members


def exact_quantile(sorted_values, p):
    """Least value v with at least p*n values <= v."""
    n = len(sorted_values)
    return sorted_values[max(math.ceil(p * n), 1) - 1]


def test_quantile_estimates_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    fact = jobs.fct_member_redemptions(spark, folder)
    values = {}
    for r in fact.select("partner_type", "miles_redeemed").collect():
        values.setdefault(r["partner_type"], []).append(float(r["miles_redeemed"]))
    for r in jobs.approx_miles_quantiles_by_partner_type(spark, folder).collect():
        v = sorted(values[r["partner_type"]])
        assert r["n"] == len(v)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            low = exact_quantile(v, max(p - 0.01, 0.0))
            high = exact_quantile(v, min(p + 0.01, 1.0))
            assert low <= got <= high, (r["partner_type"], p, got, low, high)
