"""Remove every word of a phrase of `window` words that also occurs elsewhere.

A window of words is the start of a suffix of its document, and windows repeat where suffixes share a
node of that depth in a suffix tree. The tree of all suffixes is never built. A window's anchor, its
least-hashed few words, is a prefix that equal windows have in common; suffixes whose prefix occurs
once need no tree. The others are split by prefix into groups that fit into memory, and each group
builds its own subtree from the words themselves. A prefix that too many suffixes share is lengthened
to the whole window: such suffixes meet by the window's hash and are only counted.

Neighbouring windows mostly have the same anchor. They travel as one run, and runs with equal words
travel once, however many documents copy them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedwright.llm.hashing import mix
from feedwright.operators.skew import join_dimension
from feedwright.session import checkpoint

#: Words in a prefix, as far as the window is that long.
PREFIX = 8
#: Suffixes in one subtree; a prefix with more is lengthened to the whole window.
SUBTREE = 100_000
#: Words hashed at once in a task; a longer text is still taken whole.
BLOCK = 1_000_000
_BASE = 0x5851F42D4C957F2D
#: Low bits of an anchor's key that hold its place; no text has more words.
_PLACE = np.uint64((1 << 30) - 1)

RUNS = "doc_id long, text_hash long, start int, n int, prefix long, path long"


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _stretches(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the hashes of the words between them, wherever they lie."""
    powers = [np.full(len(hashes) + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))]
    for values in powers:
        values[0] = 1
        np.multiply.accumulate(values, out=values)
    up, down = powers
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * up[:-1], out=sums[1:])
    return lambda low, high: mix((sums[high] - sums[low]) * down[low])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values, from minima of widths that double."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def _runs(hashes: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of windows, prefix and path of all runs in texts that lie end to end."""
    width = min(PREFIX, window)
    between = _stretches(hashes)
    at = np.arange(len(hashes) - width + 1)
    prefixes = between(at, at + width)
    # Equal windows hold the same least prefix at the same place; the first one wins a tie.
    anchors = _least(prefixes & ~_PLACE | at.astype(np.uint64), window - width + 1)
    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.flatnonzero(text[: len(anchors)] == text[window - 1 :])
    anchors = anchors[inside]
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[: len(anchors)])
    n = np.diff(np.append(first, len(anchors)))
    start = inside[first]
    own = text[start]
    return own, start - begins[own], n, prefixes[(anchors[first] & _PLACE).astype(np.int64)], between(start, start + n + window - 1)


def find_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that share an anchor: `n` windows from word `start` on, their `prefix` and `path`, a hash of all their words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, size = [], [], 0
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                if len(words) >= window:
                    rows.append(row)
                    texts.append(_hashes(words))
                    size += len(words)
                if texts and (size >= BLOCK or row == batch.num_rows - 1):
                    yield found(batch, rows, texts)
                    rows, texts, size = [], [], 0
            if texts:
                yield found(batch, rows, texts)

    def found(batch: pa.RecordBatch, rows: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        own, start, n, prefix, path = _runs(np.concatenate(texts), np.array([len(t) for t in texts]), window)
        source = pa.array(np.array(rows)[own])
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(source),
                batch["text_hash"].take(source),
                pa.array(start.astype(np.int32)),
                pa.array(n.astype(np.int32)),
                pa.array(prefix.view(np.int64)),
                pa.array(path.view(np.int64)),
            ],
            names=["doc_id", "text_hash", "start", "n", "prefix", "path"],
        )

    return docs.select("doc_id", "text_hash", "text").mapInArrow(find, RUNS)


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Which suffixes hang below an internal node of at least `depth` words in their suffix tree.

    Sorted suffixes and the words that neighbours share stand for the tree: an internal node is a run
    of neighbours that share as many words as it is deep. `words` are hashes, `suffixes` start places.
    """
    branches = words[suffixes[:, None] + np.arange(depth)]
    order = np.argsort(branches.view(f"V{8 * depth}").ravel())
    branches = branches[order]
    shared = np.logical_and.accumulate(branches[1:] == branches[:-1], axis=1).sum(axis=1)
    deep = np.zeros(len(order) + 1, bool)
    deep[1:-1] = shared >= depth
    below = np.zeros(len(order), bool)
    below[order] = deep[1:] | deep[:-1]
    return below


def _same_text(docs: DataFrame, other: DataFrame) -> tuple[DataFrame, Column]:
    """`other` with its key columns renamed, and the condition that joins it to `docs`; a null id equals a null id."""
    renamed = other.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    return renamed, docs["doc_id"].eqNullSafe(F.col("_id")) & (docs["text_hash"] == F.col("_hash"))


def _branches(docs: DataFrame, open_: DataFrame, window: int) -> DataFrame:
    """The words of the runs in `open_`, one row per run, or per window where the prefix is crowded."""
    places = open_.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n", "path", "subtree")).alias("places"))
    places, same = _same_text(docs, places)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, own in batch.itertuples(index=False):
                words = text.encode("utf-8", "surrogatepass").split()
                for place in own:
                    start, n = place["start"], place["n"]
                    hashes = _hashes(words[start : start + n + window - 1])
                    if place["subtree"] is not None:
                        rows.append((place["subtree"], place["path"], 0, hashes.tobytes(), None))
                        continue
                    at = np.arange(n)
                    for i, whole in enumerate(_stretches(hashes)(at, at + window).view(np.int64).tolist()):
                        rows.append((None, place["path"], i, None, whole))
            out = pd.DataFrame(rows, columns=["subtree", "path", "first", "words", "whole"])
            yield out.astype({"subtree": "Int64", "whole": "Int64"})

    # The texts are large at any size, so the plan is the same for all.
    joined = docs.hint("merge").join(places, same).select("text", "places")
    return joined.mapInPandas(cut, "subtree long, path long, first int, words binary, whole long")


def _subtree(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        runs = [np.frombuffer(words, np.uint64) for words in rows["words"]]
        lengths = np.array([len(r) for r in runs])
        n = lengths - window + 1
        run = np.repeat(np.arange(len(runs)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        below = deep_nodes(np.concatenate(runs), (np.cumsum(lengths) - lengths)[run] + at, window)
        path = rows["path"].to_numpy()[run[below]]
        return pd.DataFrame({"path": path, "first": at[below], "last": at[below]})

    return build


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Per text with repeats (doc_id, text_hash): `spans`, ranges of words that repeated windows cover."""
    runs = checkpoint(find_runs(docs, window))
    prefixes = runs.groupBy("prefix").agg(F.count("*").alias("_runs"), (F.min("path") < F.max("path")).alias("branched"))
    runs = checkpoint(join_dimension(runs, prefixes.where("_runs > 1").drop("_runs"), "prefix"))
    paths = runs.groupBy("prefix", "path", "branched").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "n")).alias("one")
    )
    paths = checkpoint(paths.select("prefix", "path", "branched", "copies", "one.*"))
    copied = paths.where("copies > 1").select("path", F.lit(0).alias("first"), (F.col("n") - 1).alias("last"))

    open_ = paths.where("branched")
    sizes = open_.groupBy("prefix").agg(F.sum("n").alias("suffixes"))
    subtrees = int((open_.agg(F.sum("n")).first()[0] or 0) // SUBTREE + 1)
    subtree = F.when(F.col("suffixes") <= SUBTREE, F.pmod("prefix", F.lit(subtrees)))
    open_ = join_dimension(open_, sizes, "prefix").withColumn("subtree", subtree)
    branches = checkpoint(_branches(docs, open_, window))
    deep = branches.where("words is not null").groupBy("subtree").applyInPandas(_subtree(window), "path long, first int, last int")
    crowded = branches.where("words is null").select("whole", "path", "first", F.col("first").alias("last"))
    shared = crowded.groupBy("whole").agg(F.count("*").alias("_n")).where("_n > 1").select("whole")
    crowded = join_dimension(crowded, shared, "whole", "left_semi").drop("whole")

    ranges = F.collect_set(F.struct("first", "last")).alias("ranges")
    repeated = copied.union(deep).union(crowded).groupBy("path").agg(ranges)
    found = join_dimension(runs.drop("prefix", "branched", "n"), repeated, "path")
    covered = F.transform("ranges", lambda r: F.struct((F.col("start") + r["first"]).alias("low"), (F.col("start") + r["last"] + window).alias("high")))
    return found.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list(covered)).alias("spans"))


def drop_repeated_phrases(docs: DataFrame, window: int = 35) -> DataFrame:
    """Per row of `docs`: doc_id, `text` with the words that stay, `n_words` and `n_removed`.

    Words are separated by ASCII white space and compared as they are; those that stay are joined by
    one space. A word goes if it lies in `window` consecutive words that also start anywhere else, in
    the same document or another; everything is judged on the given text. A null text has no words.
    Of a repeated row, each counts as a document, so both lose their windows. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    spans, same = _same_text(docs, repeated_spans(docs, window))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
                words, left, end = (text or b"").split(), [], 0
                for span in sorted(spans or (), key=lambda s: s["low"]):
                    left += words[end : span["low"]]
                    end = max(end, span["high"])
                left += words[end:]
                kept.append(b" ".join(left))
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
            columns = [batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    joined = docs.hint("merge").join(spans, same, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long")
