"""Group near-copies of documents by the exact Jaccard similarity of their word shingles.

One hash function gives every document a bottom-k sketch: its k smallest shingle hashes. Inverted
lists of retained values, taken in runs of neighbours, bring likely partners together; an estimate
from the union of two sketches drops most false ones; the full shingle sets decide. In large groups
of near-copies, most of which are too far apart, partners are found by the edits they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedwright.llm.components import connected_components
from feedwright.llm.hashing import shingle_set
from feedwright.session import checkpoint

#: Values of a sketch. Two sets of similarity 0.8 miss each other's lists about once in a million pairs.
SKETCH = 64
#: Neighbouring values that make one list, for sets of at least LONG shingles; smaller sets use two.
RUN, LONG, SHORT = 4, 13, 19
#: Values of each sketch that the estimates read, and how many of them similar sets share at least: the
#: first is small to ship and misses one similar pair in a million, the second one in a hundred million.
ESTIMATES = ((16, 4), (SKETCH, 30))


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets, null for empty ones) and sketch."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "sketch": [s[:SKETCH].view(np.int64) for s in sets],
                }
            )

    schema = "doc_id long, n_shingles long, set_key binary, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sketches, schema)


def _list_keys(sketch: Column, n: Column) -> Column:
    """Names of the inverted lists that a sketch is entered in: hashes of runs of neighbouring values.

    A value that many documents share (of a common passage) makes no long list by itself, as its
    neighbours differ. Sets within SHORT hold two common neighbours for sure if they are similar.
    """

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(sketch) - (length - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(sketch, i, length)))

    none = F.array().cast("array<long>")
    return F.concat(F.when(n >= LONG, runs(RUN)).otherwise(none), F.when(n <= SHORT, runs(2)).otherwise(none))


def _with_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """`pairs` (a, b) of nodes with the texts of both, text_a and text_b."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = checkpoint(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"))
    text = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    return pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")


def _compared(batch: pd.DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Both shingle sets of every pair and how many shingles they share."""
    last, last_set = None, None
    for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
        if a != last:
            last, last_set = a, shingle_set(a, width)
        other = shingle_set(b, width)
        yield last_set, other, len(np.intersect1d(last_set, other, assume_unique=True))


def _similar(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets have a Jaccard similarity of `percent` or more."""
    likely = pairs
    for size, least_shared in ESTIMATES:
        side = lambda k: sets.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.slice("sketch", 1, size).alias(f"s_{k}"))
        both = likely.join(side("a"), "a").join(side("b"), "b")
        least = F.slice(F.sort_array(F.array_union("s_a", "s_b")), 1, size)
        shared = F.size(F.array_intersect(least, F.array_intersect("s_a", "s_b")))
        near_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        likely = checkpoint(both.where(near_size & ((shared >= least_shared) | (F.size(least) < size))).select("a", "b"))

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [100 * common >= percent * (len(a) + len(b) - common) for a, b, common in _compared(batch, width)]
            yield batch.loc[keep, ["a", "b"]]

    return _with_texts(docs, likely).mapInPandas(confirm, "a long, b long")


def differences(hub: np.ndarray, own: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """How a set differs from its hub, and how many of the differences can be left out of a search.

    Let x be a set that is not similar to the hub. A set y similar to x then departs from the hub in
    some of the same ways: both hold a shingle that the hub lacks, or both lack one that it holds.
    Counting how many they must share at least leaves a prefix of each one's differences, in any
    order common to all, in which they meet. Returned are the differences and the prefix lengths:
    to be found by, and to search by if `own` is such an x (0 if it is similar to the hub).
    """
    added, missing = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
    changes = np.concatenate([added.view(np.int64), -1 - missing.view(np.int64)])
    gap = percent * (len(own) + len(hub)) - (100 + percent) * (len(own) - len(added))
    find = len(changes) - (100 * len(missing) + percent * len(added)) // (100 + percent)
    return changes, find, len(changes) + 1 + -gap // 100 if gap > 0 else 0


def _one_hub_each(groups: DataFrame, met: DataFrame, components: DataFrame) -> DataFrame:
    """(node, hub, component) with one hub for all nodes that hubs join, directly or not.

    The node that meets the most others becomes the hub. Similar nodes share a hub before, so they
    share one after; a node is then compared and listed once instead of once per hub.
    """
    joined = checkpoint(connected_components(groups.select(F.col("node").alias("a"), F.col("hub").alias("b"))))
    joined = joined.withColumnRenamed("component", "cluster")
    hubs = joined.join(met, "node").groupBy("cluster").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    own = joined.join(hubs, "cluster").where("node <> hub").select("node", "hub")
    return own.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _across(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar though they lie in different components, and nodes similar to their hub.

    `groups` has node, hub and component. Differences are taken from the rarest of a hub's group on,
    so edits that many copies share make few pairs. Two nodes meet only where enough differences
    follow: with c(x) shingles common to x and the hub, x and y are similar if and only if they share
    at least percent * (|x| + |y|) / (100 + percent) + |hub| - c(x) - c(y) of them.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (*differences(hub, own, percent), 2 * percent * len(own) + (100 + percent) * (len(hub) - 2 * common))
                for hub, own, common in _compared(batch, width)
            ]
            out = batch[["a", "b"]].set_axis(["hub", "node"], axis=1)
            yield out.assign(**{name: [r[i] for r in rows] for i, name in enumerate(("changes", "find", "search", "need"))})

    pairs = groups.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    found = checkpoint(_with_texts(docs, pairs).mapInPandas(compare, "hub long, node long, changes array<long>, find int, search int, need long"))
    own = ("hub", "node", "find", "search", "need")
    each = found.select(*own, F.explode("changes").alias("change"))
    common = each.join(each.groupBy("hub", "change").count(), ["hub", "change"])
    ranked = common.groupBy(*own).agg(F.sort_array(F.collect_list(F.struct("count", "change"))).alias("changes"))
    ranked = checkpoint(ranked.join(groups, ["hub", "node"]))

    def entries(length: str, node: str) -> DataFrame:
        change = F.posexplode(F.slice("changes", F.lit(1), F.col(length))).alias("place", "change")
        first = ranked.select("hub", "node", "component", "need", F.size("changes").alias("size"), change).where("change.count > 1")
        rest = (F.col("size") - F.col("place")).alias("rest")
        return first.select("hub", "change.change", "node", "component", "need", rest).toDF(
            *(f"{node}_{c}" for c in ("hub", "change", "node", "component", "need", "rest"))
        )

    enough = 2 * (100 + percent) * F.least("x_rest", "y_rest") >= F.col("x_need") + F.col("y_need")
    same_change = (F.col("x_hub") == F.col("y_hub")) & (F.col("x_change") == F.col("y_change"))
    met = entries("search", "x").join(entries("find", "y"), same_change & (F.col("x_component") != F.col("y_component")) & enough)
    pairs = met.select("x_node", "y_node").union(found.where("search = 0").select("hub", "node"))
    return pairs.select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * common shingles >= percent * all shingles of both; a component
    is all that links connect, named by its smallest doc_id, which is the one kept. A null or empty
    text and a null doc_id link with nothing and stay. Rows sharing a doc_id are judged each on its
    own text. Only doc_id and text are read.

    Equal sets are one node, so copies never make pairs. Each list is first checked against its
    hub, the node that meets the most others, which settles most groups of near-copies in one pass.
    Where nodes of one hub still lie in different components, groups that share nodes take one hub
    together, and nodes are found by what they have in common against it.
    """
    sketches = checkpoint(sketch_documents(docs, width))
    found = sketches.where("set_key is not null and doc_id is not null")
    sets = checkpoint(
        found.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    entries = sets.select("node", F.explode(F.array_distinct(_list_keys(F.col("sketch"), F.col("n_shingles")))).alias("key"))
    lists = checkpoint(entries.join(entries.groupBy("key").count().where("count > 1"), "key"))
    met = lists.groupBy("node").agg(F.sum("count").alias("met"))
    hubs = lists.join(met, "node").groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    tried = checkpoint(lists.join(hubs, "key").where("node <> hub").select("node", "hub").distinct())
    to_hub = tried.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = checkpoint(_similar(docs, sets, to_hub, width, percent))
    components = checkpoint(connected_components(links))

    groups = tried.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = groups.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    groups = checkpoint(_one_hub_each(groups.join(apart.select("hub"), "hub"), met, components))
    across = checkpoint(_across(docs, groups, width, percent).join(to_hub, ["a", "b"], "left_anti"))
    more = checkpoint(_similar(docs, sets, across, width, percent))
    if not more.isEmpty():
        components = connected_components(links.union(more))
    named = sets.select("set_key", "node").join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
