"""The corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from feedwright.llm import (
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    quality_model,
    quality_rules,
    sampling,
    web_archive,
)
from feedwright.llm.components import connected_components
from feedwright.llm.hashing import shingle_set
from feedwright.llm.queries import tokenizer_json
from feedwright.llm.suffix_merge import common_prefix, decode, front_code, merge

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _prose(rng: random.Random, n: int, syllables: str = "ka lo mi ne ru sa ti vo") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def _corpus() -> list[tuple]:
    """Made-up documents: prose, copies, near-copies, shared passages, and odd rows."""
    rng = random.Random(1)
    base, shared = _prose(rng, 300), _prose(rng, 90)
    texts = [base, base, base.replace("ka", "KA", 5) + " end", *(_prose(rng, 150) for _ in range(12))]
    texts += [_prose(rng, 60) + "\n" + shared + "\n" + _prose(rng, 60) for _ in range(4)]
    texts += [None, "", " \n\t", "one", "one", "ÉCOLE école\n\nÉCOLE école", "ab" * 900, _prose(rng, 9000), "x|$ " * 400]
    rows = [(i, t, None if i % 7 == 0 else "aa", f"s{i % 2}", None, "own") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, _prose(rng, 40), None, None, 3, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _passages(rows, span):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[j : j + span] for _, b in data for j in range(len(b) - span + 1))
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - span + 1):
            if seen[b[j : j + span]] > 1:
                gone[j : j + span] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        yield i, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def test_repeated_passages_equal_brute_force(docs, empty):
    want = Counter(_passages([(r[0], r[1]) for r in _corpus()], 400))
    assert Counter(tuple(r) for r in passage_dedup.drop_repeated_passages(docs, 400).collect()) == want
    assert passage_dedup.drop_repeated_passages(empty).count() == 0


def test_passages_are_found_in_small_runs_with_exact_hashes(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "SORTED", 7)
    monkeypatch.setattr(passage_dedup, "PER_RANGE", 50)
    # Made-up texts of few fragments: many repeats share what precedes an anchor with one text and what follows with another.
    rng = random.Random(4)
    pool = [_prose(rng, 28)[: rng.randint(90, 230)] for _ in range(7)]
    rows = [(i, " ".join(rng.choices(pool, k=rng.randint(3, 6)))) for i in range(60)]
    got = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 400).collect()
    assert Counter(map(tuple, got)) == Counter(_passages(rows, 400))
    # A text without anchors beside others must not round their 64-bit hashes.
    text = " ".join(str(n) for n in range(500))
    rows = spark.createDataFrame([(1, 0, text), (2, 0, "")], "doc_id long, text_hash int, text string").coalesce(1)
    for row in passage_dedup.find_anchors(rows, 400).collect():
        around = b"".join(passage_dedup._around(text.encode(), row["at"], 400))
        assert row["context"] % 2**64 == xxh3_64_intdigest(around)


def test_merge_of_front_coded_runs_is_the_sorted_union():
    rng = random.Random(5)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randint(0, 12))), i) for i in range(n)) for n in (0, 1, 40, 61, 7)]
    merged = list(merge([decode(front_code(r)) for r in runs]))
    assert [k for k, _, _ in merged] == sorted(k for r in runs for k, _ in r)
    assert all(n == common_prefix(a, b) for (a, _, _), (b, n, _) in zip(merged, merged[1:], strict=False))


def test_repeated_lines_stay_in_their_first_document_only(docs, empty):
    first: dict[str, int] = {}
    want = Counter()
    rows = sorted(((r[0], r[1]) for r in _corpus()), key=lambda r: (r[0] is None, r[0] or 0))
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
            if len(key) < 10 or first.setdefault(key, doc_id) == doc_id:
                kept.append(line)
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter(tuple(r) for r in out.select("doc_id", "text", "n_lines", "n_dropped").collect()) == want
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = {r[0]: set(shingle_set(r[1], 4).tolist()) for r in _corpus() if r[0] is not None}
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = near_dedup.near_duplicates(docs, width=4, percent=80).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), name[i], name[i] == i) for i, s in sets.items()
    }
    assert near_dedup.near_duplicates(empty).count() == 0


def _edited(rng: random.Random, words: list[str], n: int) -> list[str]:
    """A copy with `n` made-up edits: words changed, dropped or swapped."""
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words) - 1)
        words[at : at + 2] = rng.choice(([words[at] + rng.choice("mrst"), words[at + 1]], [words[at + 1]], [words[at + 1], words[at]]))
    return words


def test_distant_near_copies_equal_all_pairs(spark):
    """Copies with many edits are similar to few others, often not to the original."""
    rng = random.Random(3)
    base = _prose(rng, 120).split()
    texts = [_edited(rng, base, rng.randint(0, 14)) for _ in range(150)]
    texts += [_edited(rng, rng.choice(texts), rng.randint(1, 3)) for _ in range(100)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = {i: set(shingle_set(t, 4).tolist()) for i, t in rows}
    least = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = {i: low if c == high else c for i, c in least.items()}
    assert 20 < len(set(least.values())) < 200
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=80)
    assert {r.doc_id: r.component_id for r in got.collect()} == least


def test_similar_sets_meet_in_their_differences_from_any_third():
    rng = np.random.default_rng(5)
    met = 0
    for _ in range(3000):
        hub = np.sort(rng.choice(200, rng.integers(20, 60), replace=False)).astype(np.uint64)
        x = np.union1d(rng.permutation(hub)[rng.integers(0, 20) :], rng.choice(200, rng.integers(0, 20)).astype(np.uint64))
        y = np.union1d(rng.permutation(x)[rng.integers(0, 6) :], rng.choice(200, rng.integers(0, 5)).astype(np.uint64))
        near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
        changes, _, search = near_dedup.differences(hub, x, 80)
        others, find, _ = near_dedup.differences(hub, y, 80)
        assert (search > 0) == (not near(hub, x))
        if near(x, y) and not near(hub, x):
            met += 1
            assert np.isin(changes[:search], others[:find]).any()
    assert met > 300


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_packing_is_gapless_and_tokens_are_the_tokenizers(docs, empty):
    tokenizer = Tokenizer.from_str(tokenizer_json(os.environ["TOKENIZER_DIR"]))
    rows = packing.pack_documents(docs, tokenizer_json(), 512).collect()
    lengths = Counter()
    for doc_id, text, *_ in _corpus():
        lengths[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    got = Counter()
    used: dict[int, list] = {}
    for r in rows:
        got[r.doc_id] += r.length
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == lengths
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    halves = sum(r.length > 256 for r in rows)  # no two of these fit together
    assert len(used) <= max(halves, -(-sum(lengths.values()) // 512)) + 1
    assert packing.pack_documents(empty, tokenizer_json()).count() == 0


@pytest.mark.parametrize("low,high", [(800, 2500), (500, 1500), (1, 4096), (1100, 2047)])
def test_plans_need_no_more_sequences_than_best_fit(low, high):
    lengths = sorted(np.random.default_rng(low).integers(low, high, 4000).tolist(), reverse=True)
    rooms: list[int] = []  # best-fit in its plain form: the tightest room that holds the piece
    for length in lengths:
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 4096) - length)
    counts = Counter(lengths)
    plan = packing.plan_sequences(counts, 4096)
    after = plan.groupby("length")["first"].shift(-1).fillna(plan["length"].map(counts))
    assert (plan["sequence"] + after - plan["first"]).max() <= len(rooms)


def test_capitals_that_gain_a_mark_in_lower_case():
    texts = ["EVİ. EVİ, İ", "ÉCOLE. école!", "İ"]
    want = Tokenizer.from_str(tokenizer_json()).encode_batch_fast(texts, add_special_tokens=False)
    assert packing.WordIds(tokenizer_json()).of(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]


def test_packed_pieces_hold_the_ids_of_their_texts(docs):
    tokenizer = Tokenizer.from_str(tokenizer_json(os.environ["TOKENIZER_DIR"]))
    ids: dict[int, list[int]] = {}
    for r in packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_json(), 512).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        ids.setdefault(r.doc_id, []).extend(r.ids)
    texts = {r[0]: r[1] or "" for r in _corpus() if r[0] is not None}
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}


def test_statistics_and_outliers(spark, docs, empty):
    rng = random.Random(2)
    clean = [(i, _prose(rng, rng.randint(60, 200)), "aa", "s", 0, None) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "***" for w in _prose(rng, 100).split()), "aa", "s", 0, None) for i in range(9)]
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(clean + junk, SCHEMA)).collect()}
    assert not any(got[1000 + i] for i in range(9))
    assert sum(got[i] for i in range(300)) >= 297
    odd = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(odd) == len({r[0] for r in _corpus()})
    assert odd[19].n_words == 0 and odd[19].base_failed and not odd[19].kept
    assert odd[27].n_repeat_words == 400 and odd[27].n_symbols == 800
    assert quality_rules.judge_documents(empty).count() == 0


def test_outliers_are_found_where_much_is_junk(spark):
    """Made-up texts: 40 % junk of one kind, and a source where most texts are too short to count."""
    rng = random.Random(8)
    clean = lambda n: [_prose(rng, rng.randint(60, 200)) for _ in range(n)]
    junk = lambda n, words: [" ".join(w + "***" for w in _prose(rng, words).split()) for _ in range(n)]
    texts = {"half bad": (clean(360), junk(240, 100)), "mostly short": (clean(300), junk(60, 100) + junk(700, 9))}
    rows = [(good, t, "aa", source, 0, None) for source, both in texts.items() for good, own in zip((1, 0), both, strict=True) for t in own]
    judged = quality_rules.judge_documents(spark.createDataFrame([(2 * i + r[0], *r[1:]) for i, r in enumerate(rows)], SCHEMA))
    kept = {r.good: r.kept for r in judged.groupBy((F.col("doc_id") % 2).alias("good")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] == 0 and kept[1] > 0.98
    short = spark.createDataFrame([(i, "one", "aa", "s", 0, None) for i in range(3)], SCHEMA)
    assert [(r.kept, r.distance) for r in quality_rules.judge_documents(short).collect()] == [(False, None)] * 3


def test_fingerprints_after_another_read_of_the_same_table(spark, docs):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/documents.parquet"
    docs.write.parquet(path)
    spark.read.parquet(path).select("doc_id", "text").collect()
    assert fingerprints.fingerprint_documents(spark.read.parquet(path)).count() == len(_corpus())


def test_fingerprints_estimate_weighted_overlap(docs, empty):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).where("doc_id is not null").collect()}
    texts = {r[0]: r[1] or "" for r in _corpus()}
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    following = texts[7]
    quarter = len(texts[6]) // 4
    edited = texts[6][: len(texts[6]) - quarter] + following[:quarter]
    assert rows[6].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    a, b = Counter(texts[6].split()), Counter(edited.split())
    overlap = sum((a & b).values()) / sum((a | b).values())
    assert abs(rows[6].near_edited - overlap) < 0.25
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_samples_hold_the_smallest_hashes_of_each_value(spark, empty):
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id % 100 = 0, 'rare', 'common') as lang")
    got = sampling.smallest_hashes(rows, "lang", 80, 7).collect()
    placed = rows.selectExpr("doc_id", "lang", f"pmod(xxhash64(doc_id, 7), {1 << 40}) as place").collect()
    for lang, size in (("common", 80), ("rare", 60)):
        want = [r.doc_id for r in sorted((r for r in placed if r.lang == lang), key=lambda r: r.place)][:size]
        assert [r.doc_id for r in sorted((r for r in got if r.lang == lang), key=lambda r: r.n)] == want
    assert sampling.smallest_hashes(empty, "lang", 80, 7).count() == 0


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(3)
    kinds = {"aa": "ka lo mi ne ru", "bb": "kei lao mit nes ruq"}
    rows = [(i, _prose(rng, 40, kinds[k]), k, "s", 0, None) for i, k in enumerate(["aa", "bb"] * 60)]
    model = language_id.train(spark.createDataFrame(rows[:80], SCHEMA))
    odd = [(900, None, None, None, 0, None), (901, "12 -- 7", None, None, 0, None)]
    got = {r.doc_id: r for r in language_id.identify_language(spark.createDataFrame(rows[80:] + odd, SCHEMA), model).collect()}
    assert all(got[r[0]].lang_pred == r[2] and 0 <= got[r[0]].score <= 1 for r in rows[80:])
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert language_id.train(empty) == b""


def test_network_tells_held_out_junk(empty):
    rng = random.Random(4)
    good = [_prose(rng, rng.randint(20, 400)) for _ in range(120)]
    bad = [_prose(rng, rng.randint(20, 400)).replace(" ", " | ") for _ in range(120)]
    labels = np.array([1] * 80 + [0] * 80)
    net = quality_model.fit_network(good[:80] + bad[:80], labels, steps=150)
    assert (net.score(good[80:]) > 0.5).mean() > 0.95 and (net.score(bad[80:]) < 0.5).mean() > 0.95
    assert 0 <= net.score([None])[0] <= 1 and quality_model.chunks_of("é" * 3000).shape[1] == quality_model.CHUNK
    assert quality_model.train(empty.withColumn("quality", F.lit(1))) is None


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages, some with header-like text in the payload.
    rows = [(i, f"http://h{i % 5}.example.org/p?x={i}", f"<p>{i % 30}</p>\r\n\r\nWARC/1.1\r\n") for i in range(700)]
    rows += [(900, None, None), (901, "not a url [", ""), (902, "http://[bad", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.write_index(web_archive.write_archives(pages, str(tmp_path)), str(tmp_path))
    got = {r.page_id: r for r in web_archive.look_up(pages, index).collect()}
    last = {html or "": i for i, _, html in rows}
    assert len(got) == len(rows)
    for i, _, html in rows:
        main = last[html or ""]
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == main else ("revisit", main))
        assert got[i].payload_bytes == len((html or "").encode())
    assert web_archive.look_up(pages.limit(0), index).count() == 0


def test_mixing_meets_targets(spark, docs, empty):
    rng = random.Random(6)
    rows = [(i, _prose(rng, 50), "aa" if i % 10 else "bb", f"s{i % 3}", 0, None) for i in range(3000)]
    targets = {"lang": {"aa": 0.75, "bb": 0.25}}
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), keep=0.3, targets=targets).where("kept")
    tokens = {r.lang: r.n for r in out.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(tokens["bb"] / sum(tokens.values()) - 0.25) < 0.05
    assert abs(sum(tokens.values()) / (3000 * 50) - 0.3) < 0.04
    assert mixing.mix_sources(docs).count() == len(_corpus())
    assert mixing.mix_sources(empty).count() == 0


def test_mixing_evens_out_subjects(spark):
    """Made-up texts on three subjects, one of them dominant, that share half of their words."""
    rng = random.Random(9)
    subjects = rng.choices(range(3), (80, 15, 5), k=1500)
    word = lambda s: f"c{int(400 * rng.random() ** 2)}" if rng.random() < 0.5 else f"s{s}w{int(300 * rng.random() ** 2)}"
    rows = [(i, " ".join(word(s) for _ in range(80)), "aa", "s", 0, None) for i, s in enumerate(subjects)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs, keep=0.3, evenness=1.0).collect()
    pairs = Counter((subjects[r.doc_id], r.topic) for r in out)
    assert sum(n for _, n in pairs.most_common(3)) > 1470 and len({t for (_, t), _ in pairs.most_common(3)}) == 3
    kept = Counter(subjects[r.doc_id] for r in out if r.kept)
    assert kept[2] > 0.95 * subjects.count(2) and kept[0] < 0.25 * subjects.count(0)
    given = docs.withColumn("topic", F.when(F.col("doc_id") % 10 == 0, "rare").otherwise("common"))
    got = mixing.mix_sources(given, keep=0.15, evenness=1.0).collect()
    assert all(r.topic == ("common" if r.doc_id % 10 else "rare") for r in got)
    assert abs(sum(r.kept for r in got if r.topic == "rare") / sum(r.kept for r in got) - 0.5) < 0.1


def test_topics_are_learnt_from_all_texts(spark):
    """Made-up texts; the words of a few of them count as well as those of many."""
    rows = [(i, f"c{i % 5} c{i % 7} " + "rare" * (i % 500 == 3), "aa") for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    known = mixing.learn_words(docs)
    words, rarity = known["aa"]
    at = np.flatnonzero(words == xxh3_64_intdigest(b"rare"))
    assert len(at) == 1 and abs(rarity[at[0]] - np.log(2500 / 5)) < 1e-4
    texts = docs.select("doc_id", "lang", F.array(F.lit(0), F.lit(1) + F.col("doc_id") % 3).cast("array<int>").alias("words"))
    vocabulary = {"aa": (np.arange(4, dtype=np.uint64), np.array([0.1, 1, 1, 1], np.float32))}
    centres, topics = mixing.learn_topics(texts, vocabulary)["aa"]
    want = mixing.unit(np.array([[0.1, *(float(k == j) for j in range(3))] for k in range(3)]))
    assert len(set(topics[np.abs(centres).sum(axis=1) > 0])) == 3
    assert all(np.abs(centres - row).max(axis=1).min() < 1e-5 for row in want)


def test_clusters_start_from_all_texts(spark):
    """Made-up texts: a subject of one text in 80 starts a cluster, whatever the ids of its texts."""
    at = F.when(F.col("id") % 80 == 7, F.array(F.lit(0), F.lit(4), F.lit(5))).otherwise(F.array(F.lit(0), F.lit(1) + F.col("id") % 3))
    texts = spark.range(16_000).select(F.lit(5).cast("long").alias("doc_id"), F.lit("aa").alias("lang"), at.cast("array<int>").alias("words"))
    vocabulary = {"aa": (np.arange(6, dtype=np.uint64), np.array([0.1, 1, 1, 1, 4, 4], np.float32))}
    centres, topics = mixing.learn_topics(texts, vocabulary)["aa"]
    assert len(set(topics[np.abs(centres).sum(axis=1) > 0])) == 4


def test_labels_can_come_from_a_table_of_their_own(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, _prose(rng, 20) if i % 2 else "buy now " * 20) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).where("doc_id < 30")
    apart = quality_model.train(docs, labels)
    together = quality_model.train(docs.where("doc_id < 30").withColumn("quality", F.col("doc_id") % 2))
    assert np.array_equal(apart.weights, together.weights) and np.array_equal(apart.filters, together.filters)
