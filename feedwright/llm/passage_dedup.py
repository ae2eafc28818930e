"""Remove every byte of a passage of `span` bytes that also occurs elsewhere.

Suffixes are compared where they matter: at anchors, positions that equal passages select alike.
Anchors whose next bytes occur once can't lie in a repeat. The others' surroundings are sorted as
suffixes, once by what follows the anchor and once by what precedes it. Map tasks sort runs and
front-code them, a range partitioning exchanges them, and loser trees merge them without comparing
known prefixes again. Neighbours in these orders share the longest text with an anchor on either
side, which gives the repeated bytes around it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedwright.llm.anchors import anchors
from feedwright.llm.suffix_merge import common_prefix, decode, front_code, merge
from feedwright.session import checkpoint

#: Bytes that the hash of an anchor reads. Shorter ones make fewer anchors and more false repeats.
GRAM = 128
#: Ends a context that its document cuts short; never a byte of UTF-8.
CUT = b"\xff"
#: Strings sampled per range of the exchange.
SAMPLED = 40
#: Contexts that a map task sorts at a time, and that a range of the exchange holds on average at most.
SORTED, PER_RANGE = 50_000, 200_000


def _data(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _around(data: bytes, at: int, span: int) -> tuple[bytes, bytes]:
    """What precedes an anchor, read backwards, and what follows; CUT marks the document's ends."""
    before, after = data[max(0, at - (span - GRAM)) : at][::-1], data[at : at + span]
    return before + CUT * (len(before) < span - GRAM), after + CUT * (len(after) < span)


def find_anchors(docs: DataFrame, span: int) -> DataFrame:
    """Per anchor: its document (doc_id, text_hash), place `at`, `gram` and `context` (hashes)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part, places, grams, contexts = batch.iloc[low : low + 500], [], [], []
                for data in map(_data, part["text"]):
                    at, own = anchors(np.frombuffer(data, np.uint8), span, GRAM)
                    places.append(at)
                    grams.append(own)
                    contexts += [xxh3_64_intdigest(b"".join(_around(data, i, span))) for i in at.tolist()]
                out = part[["doc_id", "text_hash"]].astype({"doc_id": "Int64"})
                out = out.iloc[np.repeat(np.arange(len(part)), [len(at) for at in places])]
                yield out.assign(at=np.concatenate(places), gram=np.concatenate(grams).view(np.int64), context=np.array(contexts, np.uint64).view(np.int64))

    return docs.mapInPandas(find, "doc_id long, text_hash int, at int, gram long, context long")


def _texts_with(docs: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """The texts named by `places`, and an array per column of their rows there; a text has at most one row per anchor."""
    own = places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*columns)).alias("places"))
    own = own.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_hash", "_hash")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (docs["text_hash"] == F.col("_hash"))
    return docs.join(own, same).select("text", *(F.col(f"places.{c}").alias(c) for c in columns))


def _keys(before: bytes, after: bytes) -> tuple[bytes, bytes]:
    """The two strings that a context is sorted by; both begin with the anchor's gram."""
    return after + before, after[:GRAM] + before + after[GRAM:]


def _split(key: bytes, forward: bool, span: int) -> tuple[bytes, bytes]:
    """(what precedes, what follows) of a key."""
    if forward:
        cut = key.find(CUT, 0, span)
        n = span if cut < 0 else cut + 1
        return key[n:], key[:n]
    cut = key.find(CUT, GRAM, span)
    n = span if cut < 0 else cut + 1
    return key[GRAM:n], key[:GRAM] + key[n:]


def _shared(a: bytes, b: bytes) -> int:
    """Common bytes of two contexts; a document's end isn't one."""
    n = common_prefix(a, b)
    return n - (n > 0 and a[n - 1 : n] == CUT)


def neighbours(docs: DataFrame, chosen: DataFrame, span: int) -> DataFrame:
    """Per context of `chosen` and order: bytes shared `before` and `after` the anchor with its best neighbour.

    `chosen` has one anchor per distinct context. Ranges are cut at sampled strings, a bounded
    number per range. A run also lends its last string below a cut to the range above, and its
    first one from the cut on to the range below, so neighbours meet across cuts.
    """
    total = chosen.count()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PER_RANGE))
    texts = checkpoint(_texts_with(docs, chosen, "at", "context"))
    share = min(1.0, 2 * SAMPLED * ranges / max(1, total))

    def keyed(batch: pd.DataFrame) -> Iterator[tuple[bytes, bytes, int]]:
        for text, places, contexts in batch.itertuples(index=False):
            data = _data(text)
            for at, context in zip(places.tolist(), contexts.tolist(), strict=True):
                yield *_keys(*_around(data, at, span)), context

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            picked = [(f, b) for f, b, name in keyed(batch) if (name * 0x9E3779B97F4A7C15 & 0xFFFFFFFF) < share * 2**32]
            yield pd.DataFrame(picked, columns=["forward", "backward"])

    sampled = texts.mapInPandas(sample, "forward binary, backward binary").toPandas()
    cuts = []
    for name in ("forward", "backward"):
        strings = sorted(map(bytes, sampled[name]))
        cuts.append(sorted({strings[i * len(strings) // ranges] for i in range(1, ranges)}) if strings else [])

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for both in batched(chain.from_iterable(map(keyed, batches)), SORTED):
            for order in (0, 1):
                run = sorted((row[order], row[2]) for row in both)
                begins = [0]
                strings = [key for key, _ in run]
                for cut in cuts[order]:
                    begins.append(bisect_right(strings, cut, begins[-1]))
                begins.append(len(run))
                out = []
                for part, (low, high) in enumerate(zip(begins, begins[1:], strict=False)):
                    lent = [(run[i][0], None) for i in (low - 1, high) if 0 <= i < len(run)]
                    own = [*lent[: low > 0], *run[low:high], *lent[int(low > 0) :]]
                    if own:
                        out.append((order * ranges + part, front_code(own)))
                yield pd.DataFrame(out, columns=["part", "run"])

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, run in batch.itertuples(index=False):
                parts.setdefault(part, []).append(bytes(run))
        for part, own in parts.items():
            forward, last, best, found = part < ranges, None, (0, 0), []
            for key, shared, name in merge([decode(r) for r in own]):
                now, near = (key, name, _split(key, forward, span)), (0, 0)
                if last and shared >= GRAM and not (key == last[0] and (name is None or last[1] is None)):
                    before, after = (_shared(x, y) for x, y in zip(last[2], now[2], strict=True))
                    near = (after, before) if forward else (before, after)
                elif last and key == last[0]:  # a lent copy of the same context: keep the one with a name
                    last = now if last[1] is None else last
                    continue
                if last and last[1] is not None:
                    found.append((last[1], *max(best, near)))
                last, best = now, near
            if last and last[1] is not None:
                found.append((last[1], *best))
            out = pd.DataFrame(found, columns=["context", "after", "before"] if forward else ["context", "before", "after"])
            yield out.assign(forward=forward)[["context", "forward", "before", "after"]]

    exchanged = texts.mapInPandas(runs, "part int, run binary").repartitionById(2 * ranges, F.col("part"))
    return exchanged.mapInPandas(merged, "context long, forward boolean, before int, after int")


def _settled(docs: DataFrame, candidates: DataFrame, span: int) -> DataFrame:
    """Repeats that no single neighbour shows, as bytes `before` and `after` the anchor of a context.

    `candidates` names contexts whose windows that start `low` to `high` bytes before the anchor may
    occur elsewhere. These are hashed with their start as seed; equal ones are repeats. All hold the anchor, so together they
    reach from the start of the first one to the end of the last.
    """
    texts = _texts_with(docs, candidates, "at", "context", "low", "high")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in chain.from_iterable(batch.itertuples(index=False) for batch in batches):
            data = _data(row.text)
            low = np.maximum(row.low, row.at + span - len(data))
            sizes = np.maximum(np.minimum(row.high, row.at) - low + 1, 0)
            back = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            hashes = [xxh3_64_intdigest(data[at - n : at - n + span], n) for at, n in zip(np.repeat(row.at, sizes).tolist(), back.tolist(), strict=True)]
            yield pd.DataFrame({"context": np.repeat(row.context, sizes), "back": back, "window": np.array(hashes, np.uint64).view(np.int64)})

    hashed = texts.mapInPandas(windows, "context long, back int, window long")
    repeated = hashed.withColumn("n", F.count("*").over(Window.partitionBy("window"))).where("n > 1")
    reach = repeated.groupBy("context").agg(F.max("back").alias("before"), F.min("back").alias("least"))
    return reach.select("context", "before", (span - F.col("least")).alias("after"))


def repeated_spans(docs: DataFrame, span: int) -> DataFrame:
    """Per document with repeats (doc_id, text_hash): `spans`, the repeated byte ranges around its anchors."""
    found = checkpoint(find_anchors(docs, span))
    contexts = found.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash", "at")).alias("one"))
    groups = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    contexts = checkpoint(contexts.join(groups, "gram").select("gram", "context", "n", "kinds", "one.*"))
    chosen = contexts.where("kinds > 1")
    near = checkpoint(neighbours(docs, chosen.select("doc_id", "text_hash", "at", "context"), span))
    best = near.groupBy("context").agg(
        *(F.max(F.when(F.col("forward") == f, F.col(c))).alias(f"{c}_{k}") for f, k in ((True, "f"), (False, "b")) for c in ("before", "after"))
    )
    known = checkpoint(chosen.join(best, "context"))
    single = known.where("n = 1")
    pairs = F.array(F.struct(F.col("before_f").alias("before"), F.col("after_f").alias("after")), F.struct(F.col("before_b").alias("before"), F.col("after_b").alias("after")))
    spans = single.select("context", F.inline(pairs)).where(F.col("before") + F.col("after") >= span)
    copies = contexts.where("n > 1").select("context", F.lit(span - GRAM).alias("before"), F.lit(span).alias("after"))
    spans = spans.union(copies)
    # A window may occur elsewhere if some context shares what it holds before the anchor and some what it holds after.
    least, most = span - F.col("after_f"), F.least(F.col("before_b"), F.lit(span - GRAM))
    low, high = F.greatest(least, F.col("before_f") + 1), F.least(most, span - F.col("after_b") - 1)
    # If both neighbours show repeats, these already reach as far as any window can.
    reached = (F.col("before_f") + F.col("after_f") >= span) & (F.col("before_b") + F.col("after_b") >= span)
    open_ = single.where(~reached & (low <= high)).groupBy("gram").agg(F.min(low).alias("first"), F.max(high).alias("last"))
    candidates = known.join(open_, "gram").withColumns({"low": F.greatest(least, "first"), "high": F.least(most, "last")})
    candidates = checkpoint(candidates.where("low <= high").select("doc_id", "text_hash", "at", "context", "low", "high"))
    if not candidates.isEmpty():
        spans = spans.union(_settled(docs, candidates, span))
    ranges = F.struct((F.col("at") - F.col("before")).alias("low"), (F.col("at") + F.col("after")).alias("high"))
    return found.join(spans, "context").groupBy("doc_id", "text_hash").agg(F.collect_set(ranges).alias("spans"))


def drop_repeated_passages(docs: DataFrame, span: int = 400) -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    A byte goes if it lies in `span` bytes of UTF-8 text that also start anywhere else, in the same
    document or another; overlapping occurrences count, and no match crosses documents. Everything is
    judged on the given text. A null text is empty and loses nothing. A repeated row counts as
    another document, so both lose what they share.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("text_hash"))
    spans = repeated_spans(docs.select("doc_id", "text_hash", "text"), span)
    spans = spans.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_hash", "_hash")
    same: Column = docs["doc_id"].eqNullSafe(F.col("_id")) & (docs["text_hash"] == F.col("_hash"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, lows, highs in batch[["text", "low", "high"]].itertuples(index=False):
                data, kept, end, removed, runs = _data(text), [], 0, 0, 0
                for low, high in sorted(zip(lows.clip(0).tolist(), highs.tolist(), strict=True)) if lows is not None else ():
                    high = min(high, len(data))
                    if low > end or not runs:
                        kept.append(data[end:low])
                        runs += 1
                    removed += max(0, high - max(low, end))
                    end = max(end, high)
                kept.append(data[end:])
                rows.append((len(data), removed, runs, sha256(b"".join(kept)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    joined = docs.join(spans, same, "left").select("doc_id", "text", "spans.low", "spans.high")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
