"""Compare the words of a language's sources: how far each is from every other, and by which terms.

Counts of terms by source form a matrix that is mostly zero. It is cut into blocks of terms, and each
block becomes a quadtree of its nonzero places. Pairs of sources go down the tree together: a quadrant
that is empty for both is priced at once, since every term in it has the same two shares, and only
places where one of them has a count are looked at singly. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint

#: Shares are whole numbers of one part in a thousand million.
DIGITS = 9
#: Distinct terms that a task holds before it sends on their counts.
HELD = 500_000
#: Places of a block, counted once for every pair of sources.
BLOCK = 1 << 22

#: Bytes that separate terms become spaces and A-Z lower case; all beyond ASCII stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters and of all characters beyond ASCII, with only A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, one or more rows per term and source."""

    def rows(held: dict[tuple, tuple[Counter, Counter]]) -> pa.RecordBatch:
        langs, sources, terms, n, in_docs = [], [], [], [], []
        for (lang, source), (counts, having) in held.items():
            langs += [lang] * len(counts)
            sources += [source] * len(counts)
            terms += counts
            n += counts.values()
            in_docs += map(having.__getitem__, counts)
        columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(in_docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for at in range(batch.num_rows):
                words = terms_of(texts[at].as_py())
                counts, having = held.setdefault((batch["lang"][at].as_py(), batch["source"][at].as_py()), (Counter(), Counter()))
                counts.update(words)
                having.update(set(words))
            if sum(len(counts) for counts, _ in held.values()) > HELD:
                yield rows(held)
                held = {}
        yield rows(held)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**DIGITS * (counts + 1) / totals), digit by digit so that nothing overflows."""
    rest, share = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(DIGITS // 3):
        whole, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + whole
    return share + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def quadtree(rows: np.ndarray, columns: np.ndarray, height: int) -> list[np.ndarray]:
    """Per level from the root down, which quadrants of a square of 2**height places hold a nonzero one.

    A quadrant is named by row << height | column, both counted in its level's quadrants.
    """
    return [np.unique((rows >> height - level) << height | columns >> height - level) for level in range(height + 1)]


def _holds(quadrants: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = np.searchsorted(quadrants, names)
    return quadrants[np.minimum(at, len(quadrants) - 1)] == names if len(quadrants) else np.zeros(len(names), bool)


def pair_distances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Summed distance of each row of `counts` (sources by terms) from each other row; `totals` scale the shares."""
    sources, terms = counts.shape
    height = max(sources - 1, terms - 1, 1).bit_length()
    # Terms of the same sources side by side make large empty quadrants.
    counts = counts[:, np.lexsort(counts > 0)] if terms else counts
    tree = quadtree(*np.nonzero(counts), height)
    one, other = (x.ravel() for x in np.nonzero(~np.eye(sources, dtype=bool)))
    column, result = np.zeros(len(one), np.int64), np.zeros((sources, sources), np.int64)
    none = shares(np.zeros(sources, np.int64), totals)
    for level, quadrants in enumerate(tree):
        shift = height - level
        filled = _holds(quadrants, one >> shift << height | column) | _holds(quadrants, other >> shift << height | column)
        a, b, begin = one[~filled], other[~filled], column[~filled] << shift
        width = np.clip(terms - begin, 0, 1 << shift)
        np.add.at(result, (a, b), width * distances(none[a], none[b]))
        one, other, column = one[filled], other[filled], column[filled]
        if level < height:
            one, other = np.repeat(one, 2), np.repeat(other, 2)
            column = np.repeat(column * 2, 2) + np.tile([0, 1], len(column))
    p, q = (shares(counts[x, column], totals[x]) for x in (one, other))
    np.add.at(result, (one, other), distances(p, q))
    return result


def _compare(top: int):
    """Distances within one block of terms: of all pairs of sources, and of each source's `top` terms from the language."""

    def compare(cells: pd.DataFrame, language: pd.DataFrame) -> pd.DataFrame:
        known = language.iloc[0]
        sources = pd.Index(known["sources"])
        totals = np.asarray(known["totals"], np.int64) + known["terms"]
        number, terms = pd.factorize(cells["term"], sort=True)
        counts = np.zeros((len(sources), len(terms)), np.int64)
        counts[sources.get_indexer(cells["source"]), number] = cells["n"]
        found = []
        if len(sources) > 1:
            # Without a term there is nothing to divide by, and nothing to sum.
            value = pair_distances(counts, np.maximum(totals, 1))
            one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            found.append(pd.DataFrame({"source": sources[one], "part": "pair", "item": sources[other], "value": value[one, other]}))
        if len(terms):
            general = shares(counts.sum(axis=0), np.int64(sum(known["totals"]) + known["terms"]))
            for source, own, total in zip(sources, counts, totals, strict=True):
                share = shares(own, total)
                more = np.flatnonzero((own > 0) & (share > general))
                value = distances(share[more], general[more])
                best = np.argsort(-value, kind="stable")[:top]  # terms are in order, so ties are too
                found.append(pd.DataFrame({"source": source, "part": "term", "item": terms[more[best]], "value": value[best]}))
        out = pd.concat(found) if found else pd.DataFrame(columns=["source", "part", "item", "value"])
        return out.assign(lang=known["lang"])[["lang", "source", "part", "item", "value"]]

    return compare


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language differ in their terms.

    Part `pair` ranks a source's distances from every other source, part `term` its `top` terms that
    are more frequent there than in the language. Only terms in at least `min_docs` documents of the
    language count; a source's share of a term is smoothed by one occurrence. A distance is
    (p - q)**2 / q, rounded down. Nulls in text, lang and source count as empty, repeated rows each
    count as a document, and a source without terms is compared like any other.
    """
    blank = {c: F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")}
    docs = docs.select(*blank.values())
    # One exchange serves both groupings; tasks have already summed their own counts.
    by_source = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = checkpoint(by_term.where(F.col("docs") >= min_docs).select("lang", "term", "counts"))

    cells = kept.select("lang", "term", F.inline("counts"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.select("lang", F.struct("source", F.coalesce("n", F.lit(0)).alias("n")).alias("own"))
    languages = groups.groupBy("lang").agg(F.sort_array(F.collect_list("own")).alias("own"))
    languages = languages.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    terms = F.coalesce("terms", F.lit(0))
    blocks = F.ceil(terms * F.size("own") * F.size("own") / BLOCK)
    languages = checkpoint(
        languages.select("lang", F.col("own.source").alias("sources"), F.col("own.n").alias("totals"), terms.alias("terms"), F.greatest(blocks, F.lit(1)).alias("blocks"))
    )
    # One short row per language; the result has a row for every pair of its sources.
    dealt = cells.join(F.broadcast(languages.select("lang", "blocks")), "lang")
    dealt = dealt.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "source", "n")
    sides = languages.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "sources", "totals", "terms")
    found = dealt.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInPandas(_compare(top), "lang string, source string, part string, item string, value long")

    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
