"""The stages from raw documents to packed sequences, on documents made up here."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, kept boolean"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(("ka", "lo", "mi", "ne", "ru", "sa", "ti"), k=rng.randint(1, 4))) for _ in range(n))


def _row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "aa", "web", len(text or ""), "own", None


@pytest.fixture
def store(spark, tmp_path):
    def write(rows: list[tuple]):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        return spark.read.parquet(str(tmp_path / "documents.parquet"))

    return write


def _rows(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_of_several_equal_rows_stays(spark, store):
    rng = random.Random(5)
    a, b, c = (_prose(rng, 80) for _ in range(3))
    near = a + " end"
    docs = store([_row(1, a), _row(1, a), _row(1, b), _row(None, c), _row(None, c), _row(2, near), _row(3, None), _row(3, None)])
    kept = _rows(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert sum(n for (_, text), n in kept.items() if text in (a, near)) == 1
    assert kept[1, b] == 1 and kept[None, c] == 1  # an id shared with a copy condemns nothing
    assert kept[3, None] == 2  # without words nothing is a copy


def test_bad_documents_go_with_or_without_an_id(spark, store):
    rng = random.Random(6)
    good = [_row(i if i % 5 else None, _prose(rng, 120)) for i in range(60)]
    bad = [_row(None, "too short"), _row(1, "too short"), _row(1, "again and " * 60), _row(None, None)]
    stored = store(good + bad)
    kept = corpus_pipeline.drop_low_quality(spark, stored, "")
    assert kept.schema == stored.schema
    assert kept.where("_row = 'own'").count() == kept.count()
    assert _rows(kept) == _rows(stored.where("text not like 'too%' and text not like 'again%'"))
    unstored = spark.createDataFrame(good + bad, SCHEMA)
    assert _rows(corpus_pipeline.drop_low_quality(spark, unstored, "")) == _rows(kept)


def test_sampling_takes_rows_without_an_id_one_by_one(spark, store):
    rng = random.Random(7)
    docs = store([_row(None, _prose(rng, 60)) for _ in range(200)])
    once = _rows(corpus_pipeline.mix_to_targets(spark, docs, ""))
    assert 80 < sum(once.values()) < 160
    assert _rows(corpus_pipeline.mix_to_targets(spark, docs.repartition(7), "")) == once


def test_no_documents(spark, store, tmp_path):
    store([])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
