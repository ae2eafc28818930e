"""Distances between sources against plain sums over all terms, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedwright.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n string, term int"
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _expected(rows: list[tuple], min_docs: int, top: int) -> Counter:
    having, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        groups[lang].add(source)
        terms = [_lower(t) for t in _TERM.findall(text)]
        counts[lang, source].update(terms)
        having[lang].update(set(terms))
    result = []
    distance = lambda p, q: (p - q) ** 2 // q
    for lang, sources in groups.items():
        kept = sorted(t for t, n in having[lang].items() if n >= min_docs)
        share = lambda n, total: 1 + 10**9 * (n + 1) // (total + len(kept))
        totals = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        shares = {s: [share(counts[lang, s][t], totals[s]) for t in kept] for s in sources}
        general = [share(sum(counts[lang, s][t] for s in sources), sum(totals.values())) for t in kept]
        for s in sources:
            pairs = [(-sum(map(distance, shares[s], shares[o])), o) for o in sources if o != s]
            terms = [(-distance(p, q), t) for p, q, t in zip(shares[s], general, kept, strict=True) if counts[lang, s][t] and p > q]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)]
    return Counter(result)


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_distances_equal_plain_sums(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    rng = random.Random(2)
    words = ["Ka", "lo", "É", "mi3ne", "x_y", "日本", "zz z", *("w" + chr(97 + i) * 2 for i in range(20))]
    rows = [(" ".join(rng.choices(words[i % 5 :], k=rng.randint(0, 30))), "ab"[i % 2], f"s{i % 7}") for i in range(90)]
    rows += [(None, None, None), ("", "a", "no terms"), ("one", "c", "x"), ("1 2", "c", "y"), rows[1], (None, "a", None)]
    docs = spark.createDataFrame([(None, *r, "own", 1) for r in rows], SCHEMA)
    got = source_divergence.audit_sources(docs, min_docs=3, top=5)
    assert Counter(tuple(r) for r in got.collect()) == _expected(rows, 3, 5)


def test_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_in_a_quadtree_equal_sums_over_the_whole_matrix():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 50, (6, 70)) * (rng.random((6, 70)) < 0.1)
    totals = counts.sum(axis=1) + 70
    shares = np.array([source_divergence.shares(own, n) for own, n in zip(counts, totals, strict=True)])
    want = [[int(((p - q) ** 2 // q).sum()) for q in shares] for p in shares]
    assert source_divergence.pair_distances(counts, totals).tolist() == want
