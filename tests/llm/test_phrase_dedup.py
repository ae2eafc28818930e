"""Removal of repeated phrases against a count of all windows, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from feedwright.llm import phrase_dedup

SCHEMA = "doc_id long, text string, n_words string, spans int"


def _texts() -> list[str | None]:
    """Prose of few different words, copies with and without edits, shared passages, periodic and odd texts."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices("ka lo mi Ne ru é".split(), k=n))
    base, shared = prose(120), prose(40)
    edited = [base.replace("Ne", "x", i) for i in range(6)]
    within = [f"{prose(rng.randint(0, 12))} {shared}\t{prose(rng.randint(0, 9))}" for _ in range(12)]
    odd = [None, "", " \n\v", "one", "a " * 90, "a b " * 60 + " ", " ".join("ab" * 40), prose(3000)]
    return [base, base, *edited, *within, *odd, *(prose(30) for _ in range(9))]


def _expected(rows: list[tuple], window: int) -> Counter:
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[j : j + window]) for _, w in texts for j in range(len(w) - window + 1))
    result = Counter()
    for i, words in texts:
        gone = np.zeros(len(words), bool)
        for j in range(len(words) - window + 1):
            if seen[tuple(words[j : j + window])] > 1:
                gone[j : j + window] = True
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        result[i, kept, len(words), int(gone.sum())] += 1
    return result


@pytest.mark.parametrize(("window", "subtree"), [(12, 100_000), (12, 40), (5, 100_000)])
def test_repeated_phrases_equal_a_count_of_all_windows(spark, monkeypatch, window, subtree):
    """With a small limit, crowded prefixes are lengthened and the other suffixes spread over many subtrees."""
    monkeypatch.setattr(phrase_dedup, "SUBTREE", subtree)
    rows = list(enumerate(_texts()))
    rows += [rows[3], (None, rows[9][1]), (None, None), (5, "another text of the same id")]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    got = phrase_dedup.drop_repeated_phrases(docs, window)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert Counter(tuple(r) for r in got.collect()) == _expected(rows, window)


def test_no_documents(spark):
    assert phrase_dedup.drop_repeated_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deep_nodes_are_the_prefixes_that_suffixes_share():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 3, 400).astype(np.uint64)
    suffixes = np.arange(390)
    seen = Counter(words[i : i + 6].tobytes() for i in suffixes)
    want = [seen[words[i : i + 6].tobytes()] > 1 for i in suffixes]
    assert phrase_dedup.deep_nodes(words, suffixes, 6).tolist() == want
