"""Fingerprints of documents whose agreement estimates their weighted word overlap.

Consistent weighted sampling: every word, weighted by how often it occurs, draws gamma-distributed
variates from its own hash, and each sample keeps the word with the smallest key. Two texts keep
the same one with a probability equal to their generalised Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.hashing import mix, word_hashes

#: Samples of a fingerprint, each kept as 16 bits.
SAMPLES = 64
#: Texts whose samples are drawn together.
TOGETHER = 48
_STREAMS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, SAMPLES, 1)


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """A uniform variate in (0, 1) from 21 of the 64 bits."""
    return (((bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-21)


def _draws(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sample and term: the sampling key (its logarithm) and the level that the weight reaches."""
    bits = mix(terms ^ _STREAMS[0])
    r = -np.log(_uniform(bits, 43) * _uniform(bits, 22))  # Gamma(2, 1)
    beta = _uniform(bits, 1)
    bits = mix(terms ^ _STREAMS[1])
    log_c = np.log(-np.log(_uniform(bits, 43) * _uniform(bits, 22)))  # the logarithm of another Gamma(2, 1)
    level = np.floor(np.log(weights.astype(np.float32)) / r + beta)
    return log_c - r * (level - beta + 1), level


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of SAMPLES 16-bit values per text; a text without words gets zeros."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for at in range(0, len(texts), TOGETHER):
        counted = [np.unique(word_hashes(t), return_counts=True) for t in texts[at : at + TOGETHER]]
        full = [i for i, (terms, _) in enumerate(counted) if len(terms)]
        if not full:
            continue
        terms, counts = (np.concatenate([counted[i][k] for i in full]) for k in (0, 1))
        both, where = np.unique(mix(terms) + counts.astype(np.uint64), return_index=True)
        row = np.searchsorted(both, mix(terms) + counts.astype(np.uint64))
        key, level = _draws(terms[where], counts[where])
        begin = 0
        for i in full:
            own = row[begin : begin + len(counted[i][0])]
            begin += len(own)
            best = own[key.take(own, axis=1).argmin(axis=1)]
            reached = level[np.arange(SAMPLES), best].astype(np.int64).view(np.uint64)
            out[at + i] = mix(terms[where[best]] + reached * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row: 1 for equal texts, also for two without words."""
    return (a == b).mean(axis=1)


def _place(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted `bounds` are at most `value`, by binary search; 0 for a null."""
    held, steps = F.array(*map(F.lit, bounds)), [2**k for k in reversed(range(len(bounds).bit_length()))]
    if not bounds:
        return F.lit(0)
    go = lambda at, step: F.when(F.get(held, at + step - 1) <= value, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), go)


def in_slices(docs: DataFrame, parts: int) -> DataFrame:
    """`doc_id` and `text` by ascending doc_id, a slice per partition, each followed by a borrowed row.

    The borrowed row is the first one of the next slice; the last slice borrows the very first.
    Rows without an id come first, equal ids go by text. Only the bounds of the slices and their
    first ids reach the driver, one of each per slice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shares = [i / parts for i in range(1, parts)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else None
    docs = docs.withColumn("part", _place(F.col("doc_id"), sorted(set(bounds or []))))
    least = F.when(F.count_if(F.isnull("doc_id")) == 0, F.min("doc_id"))
    firsts = sorted(docs.groupBy("part").agg(least).collect())
    lows, borrowers = [None] * parts, [None] * parts
    for i, (part, low) in enumerate(firsts):
        lows[part], borrowers[part] = low, firsts[i - 1][0]
    of_part = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("part"))
    is_first = F.col("doc_id").eqNullSafe(of_part(lows, "long"))
    docs = docs.withColumn("borrower", F.when(is_first, of_part(borrowers, "int")))
    own = F.struct("part", F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("borrower").alias("part"), F.lit(True).alias("borrowed"))
    places = F.when(F.isnull("borrower"), F.array(own)).otherwise(F.array(own, lent))
    rows = docs.select("doc_id", "text", F.explode(places).alias("to"))
    return (
        rows.select("doc_id", "text", "to.*")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("borrowed", F.asc_nulls_first("doc_id"), "text")
    )


def _hex(rows: np.ndarray) -> list[str]:
    return [r.astype(">u2").tobytes().hex() for r in rows]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_chars, its fingerprint, and how like it is to two other texts.

    `near_edited` compares it with the text after an edit: the last quarter of its code points
    replaced by as many from the start of the next document (or all of it). `near_next` compares it
    with the next document. Documents follow each other by ascending doc_id, the first after the
    last. A null text is empty. Equal texts have equal fingerprints; texts without words are alike.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple[int | None, str] | None = None
        for batch in batches:
            kept = int((~batch["borrowed"]).sum())
            if kept < len(batch) and (kept or last):
                batch = batch.iloc[: kept + 1]
            elif not kept:
                continue
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            texts = [t or "" for t in batch["text"]]
            if last is not None:
                ids, texts = [last[0], *ids], [last[1], *texts]
            edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:], strict=False)]
            # Side by side, a text and its edit share the draws of their common words.
            both = fingerprints([*chain.from_iterable(zip(texts, edited, strict=False)), texts[-1]])
            own, changed = both[::2], both[1::2]
            last = (ids[-1], texts[-1]) if kept == len(batch) else None
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(ids[:-1], "Int64"),
                    "n_chars": [len(t) for t in texts[:-1]],
                    "edited_sha256": [sha256(t.encode("utf-8")).hexdigest() for t in edited],
                    "fingerprint": _hex(own[:-1]),
                    "edited_fingerprint": _hex(changed),
                    "near_edited": likeness(own[:-1], changed),
                    "near_next": likeness(own[:-1], own[1:]),
                }
            )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_slices(docs, parts).select("doc_id", "text", "borrowed").mapInPandas(compare, schema)
