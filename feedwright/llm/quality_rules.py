"""Reject documents whose statistics lie far outside those of their language and source.

Every document gets a vector of transformed text statistics. Per language and source, a
minimum-covariance-determinant estimate finds the centre and spread of the most compact half of
the documents, so junk can't widen the limits that it is judged by as long as it is the minority.
Documents beyond a Mahalanobis distance are rejected, after two plain rules for short and
repetitive texts; what those reject takes no part in the estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.columns import WHITE_SPACE, let
from feedwright.session import checkpoint

SYMBOLS = "#*$%&|<>"
WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Each statistic of the vector with the smallest spread that counts as one: differences below it
#: are no sign of junk, even where all other documents of a stratum agree exactly.
FEATURES = {
    "f_word_length": 0.08,
    "f_symbols": 0.06,
    "f_capitals": 0.06,
    "f_repeated_lines": 0.12,
    "f_repeated_words": 0.08,
}


@dataclass(frozen=True)
class OutlierRules:
    """Limits of the rules.

    min_words       shorter documents fail
    max_repeated    largest share, in percent, of words in repeated 8-word windows
    core_share      share of a stratum that its estimate is fitted to; the rest may be junk
    spread          widens the core's covariance to that of all regular documents
    max_distance    largest Mahalanobis distance of a kept document
    min_stratum     strata with fewer documents to fit to are pooled by language, then over all languages
    steps           concentration steps
    """

    min_words: int = 20
    max_repeated: int = 30
    core_share: float = 0.5
    spread: float = 1.9
    max_distance: float = 5.0
    min_stratum: int = 200
    steps: int = 3


def _positions_in_repeats(windows: Column) -> Column:
    """Number of words that lie in a window whose hash occurs more than once in `windows`."""

    def among(ordered: Column) -> Column:
        same = lambda e, j: (j >= 0) & (F.get(ordered, F.greatest(j, F.lit(0)))["h"] == e["h"])
        repeated = F.filter(ordered, lambda e, j: F.coalesce(same(e, j - 1) | same(e, j + 1), same(e, j - 1)))
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        covered = lambda a, i: F.struct(
            (a["words"] + i + WINDOW - F.greatest(a["end"], i)).alias("words"), (i + WINDOW).alias("end")
        )
        return F.aggregate(starts, begin, covered, lambda a: a["words"])

    return let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), among)


def _repeat_words(words: Column) -> Column:
    n = F.size(words) - (WINDOW - 1)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return let(
            windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_positions_in_repeats(w))
        )

    return F.when(n < 2, F.lit(0)).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), count))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, lang, source and the counts that the rules read (longs).

    A null text has no words. Only these columns are returned, whatever else `docs` holds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    with_word = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(F.col("words")),
        "n_lines": F.size(F.split("text", "\n")),
        "n_capitals": F.char_length(F.regexp_replace("text", "[^A-Z]+", "")),
    }
    return docs.select("doc_id", "lang", "source", text.alias("text"), words.alias("words")).select(
        "doc_id", "lang", "source", *(c.cast("long").alias(k) for k, c in counts.items())
    )


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "f_word_length": F.log(chars / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / chars),
        "f_capitals": F.sqrt(F.col("n_capitals") / chars),
        "f_repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "f_repeated_words": F.col("n_repeat_words") / words,
    }


def _strata(rows: DataFrame, min_rows: int) -> DataFrame:
    """`lang`, `source` and the stratum that their documents are judged in, by those that pass the plain rules."""
    sizes = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("count"))
    small = F.col("count") < min_rows
    pooled = F.sum(F.when(small, F.col("count")).otherwise(0)).over(Window.partitionBy("lang"))
    name = lambda *c: F.to_json(F.struct(*c))
    return sizes.select(
        "lang",
        "source",
        F.when(~small, name("lang", "source"))
        .when(pooled >= min_rows, name(F.col("lang").alias("all_of")))
        .otherwise("all")
        .alias("stratum"),
    )


def _squared_distance(names: Sequence[str]) -> Column:
    """From the columns `m` (means) and `w` (inverse Cholesky factor, row by row) of an estimate."""
    total, at = F.lit(0.0), 0
    for i in range(len(names)):
        terms = [F.get("w", F.lit(at + j)) * (F.col(names[j]) - F.get("m", F.lit(j))) for j in range(i + 1)]
        total, at = total + F.pow(sum(terms[1:], terms[0]), F.lit(2.0)), at + i + 1
    return total


def _estimate(moments: DataFrame, names: Sequence[str], floors: Sequence[float], spread: float) -> DataFrame:
    """Means, inverse Cholesky factor and log-determinant per stratum and start, from summed moments."""
    p = len(names)
    out = moments
    cov = {}
    for i in range(p):
        for j in range(i + 1):
            c = F.col(f"s{i}_{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") / F.col("n")
            cov[i, j] = c * spread + (floors[i] ** 2 if i == j else 0.0)
    out = out.select("stratum", "start", "n", *(F.col(f"s{i}") for i in range(p)), *(c.alias(f"c{i}_{j}") for (i, j), c in cov.items()))
    for j in range(p):  # Cholesky, a column at a time
        known = lambda i, j=j: sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{j}_{j}", F.sqrt(F.greatest(F.col(f"c{j}_{j}") - known(j), F.lit(1e-12))))
        out = out.withColumns({f"l{i}_{j}": (F.col(f"c{i}_{j}") - known(i)) / F.col(f"l{j}_{j}") for i in range(j + 1, p)}) if j + 1 < p else out
    for i in range(p):  # its inverse, a row at a time
        row = {f"w{i}_{i}": 1 / F.col(f"l{i}_{i}")}
        for j in range(i):
            row[f"w{i}_{j}"] = -sum((F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l{i}_{i}")
        out = out.withColumns(row)
    return out.select(
        "stratum",
        "start",
        F.array(*(F.col(f"s{i}") / F.col("n") for i in range(p))).alias("m"),
        F.array(*(F.col(f"w{i}_{j}") for i in range(p) for j in range(i + 1))).alias("w"),
        sum((F.log(f"l{i}_{i}") for i in range(p)), F.lit(0.0)).alias("log_det"),
    )


def _core_moments(rows: DataFrame, distance: Column, names: Sequence[str], core_share: float) -> DataFrame:
    """Sums over the `core_share` of each stratum and start with the smallest distances.

    Rows are summed per narrow distance ring before any shuffle; whole rings are then taken from
    the inside until the share is reached. No stratum is ever gathered.
    """
    p = len(names)
    sums = {"n": F.count(F.lit(1))} | {f"s{i}": F.sum(names[i]) for i in range(p)}
    sums |= {f"s{i}_{j}": F.sum(F.col(names[i]) * F.col(names[j])) for i in range(p) for j in range(i + 1)}
    ring = F.least(F.floor(F.sqrt(distance) * 32), F.lit(2000)).cast("int")
    rings = rows.groupBy("stratum", "start", ring.alias("ring")).agg(*(c.alias(k) for k, c in sums.items()))
    inner = Window.partitionBy("stratum", "start").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stratum", "start")
    return (
        rings.withColumn("inside", F.coalesce(F.sum("n").over(inner), F.lit(0)))
        .withColumn("all", F.sum("n").over(whole))
        .where(F.col("inside") < core_share * F.col("all"))
        .groupBy("stratum", "start")
        .agg(*(F.sum(k).alias(k) for k in sums))
    )


def _starts(names: Sequence[str]) -> Column:
    """Three first orderings of a stratum, by different norms of the robustly scaled vector."""
    z = [F.abs(F.col(k) - F.get("centre", F.lit(i))) / F.get("scale", F.lit(i)) for i, k in enumerate(names)]
    return F.array(sum((x * x for x in z[1:]), z[0] * z[0]), F.pow(sum(z[1:], z[0]), F.lit(2.0)), F.pow(F.greatest(*z), F.lit(2.0)))


def robust_estimates(rows: DataFrame, rules: OutlierRules = OutlierRules()) -> DataFrame:
    """The estimate of least determinant per `stratum`: means `m` and inverse Cholesky factor `w`."""
    names, floors = list(FEATURES), list(FEATURES.values())
    quartiles = rows.groupBy("stratum").agg(
        *(F.percentile_approx(k, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, k in enumerate(names))
    )
    scales = quartiles.select(
        "stratum",
        F.array(*(F.col(f"q{i}")[1] for i in range(len(names)))).alias("centre"),
        F.array(*((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35 + f for i, f in enumerate(floors))).alias("scale"),
    )
    first = rows.join(scales, "stratum").select("stratum", *names, F.posexplode(_starts(names)).alias("start", "d"))
    fit = lambda moments: checkpoint(_estimate(moments, names, floors, rules.spread))
    found = fit(_core_moments(first, F.col("d"), names, rules.core_share))
    for _ in range(rules.steps - 1):
        found = fit(_core_moments(rows.join(found, "stratum"), _squared_distance(names), names, rules.core_share))
    return found.groupBy("stratum").agg(F.min_by(F.struct("m", "w"), F.struct("log_det", "start")).alias("best")).select("stratum", "best.*")


def judge_documents(docs: DataFrame, rules: OutlierRules = OutlierRules()) -> DataFrame:
    """Per row of `docs`: doc_id, the text statistics, base_failed, distance and kept.

    Strata are language and source; a null of either is a value of its own. Strata of fewer than
    `min_stratum` documents that pass the plain rules are pooled. `distance` is null where a pool has
    none at all. Repeated rows are judged alike, each on its own row.
    """
    names = list(FEATURES)
    base_failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated * F.col("n_words"))
    stats = checkpoint(text_statistics(docs).withColumns(_vector() | {"base_failed": base_failed}))
    strata = _strata(stats, rules.min_stratum).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "stratum")
    same = stats["lang"].eqNullSafe(F.col("_lang")) & stats["source"].eqNullSafe(F.col("_source"))
    rows = checkpoint(stats.join(strata, same).drop("_lang", "_source"))
    estimates = robust_estimates(rows.where("not base_failed"), rules)
    judged = rows.join(estimates, "stratum", "left").withColumn("distance", F.sqrt(_squared_distance(names)))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= rules.max_distance)).alias("kept"),
        "distance",
    )
