"""Sample documents so that tokens meet target shares of source, language and topic at once.

Iterative proportional fitting rakes the tokens of each (source, language, topic) cell to the three
marginals in turn until all hold. The raked weights, scaled to the wanted amount of text, are the
probabilities with which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.hashing import word_hashes
from feedwright.llm.topics import CLUSTERS, WORDS, cluster_sums, companions, first_centres, nearest, projection, subjects, unit
from feedwright.session import checkpoint

#: In the order of raking. Topics of one language only would shift its share, so languages come after them.
DIMENSIONS = ("source", "topic", "lang")
#: Passes over all texts that move the clusters at most.
PASSES = 5
#: Texts that are compared with the centres at a time.
COMPARED = 1000

#: Per language: its known words (sorted hashes) and their rarity.
Vocabulary = dict[str, tuple[np.ndarray, np.ndarray]]


def _language() -> Column:
    return F.coalesce(F.col("lang"), F.lit("")).alias("lang")


def learn_words(docs: DataFrame) -> Vocabulary:
    """The words of each language ("" for none) that tell its texts apart best, by their counts in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sets = [w for w in (np.unique(word_hashes(t, lower=True)) for t in texts) if len(w)]
                words, held = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "word": words.view(np.int64), "held": held, "texts": 0})
                yield pd.DataFrame({"lang": [lang], "word": [0], "held": [0], "texts": [len(sets)]})

    counted = docs.select(_language(), "text").mapInPandas(count, "lang string, word long, held long, texts long")
    counts = checkpoint(counted.groupBy("lang", "word").agg(F.sum("held").alias("held"), F.sum("texts").alias("texts")))
    totals = counts.where("texts > 0").select("lang", F.col("texts").alias("total"))
    rarity = F.log(F.col("total") / F.col("held"))
    valued = counts.where("held > 2").join(F.broadcast(totals), "lang").select("lang", "word", rarity.alias("rarity"), (F.col("held") * rarity).alias("value"))
    best = Window.partitionBy("lang").orderBy(F.desc("value"), "word")
    chosen = valued.where("value > 0").withColumn("n", F.row_number().over(best)).where(F.col("n") <= WORDS).toPandas()
    known = {lang: (np.empty(0, np.uint64), np.empty(0, np.float32)) for (lang,) in totals.select("lang").collect()}
    for lang, own in chosen.groupby("lang"):
        words = own["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        known[lang] = words[order], own["rarity"].to_numpy(np.float32)[order]
    return known


def learn_topics(texts: DataFrame, known: Vocabulary, seed: int = 7) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language: centres of clusters of all its `texts` (doc_id, lang, words), and the topic of each cluster.

    Languages share no words to compare their subjects by, so each has topics of its own.
    """
    texts = texts.where(F.size("words") > 0).select(_language(), "words")
    schema = "lang string, cluster int, total binary, size long"

    def add(own: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(t) for t in own["total"])
        return own.iloc[:1].assign(total=[total.tobytes()], size=own["size"].sum())

    def summed(sums_of: Callable, models: dict[str, np.ndarray]) -> list[tuple[str, int, bytes, int]]:
        """What `sums_of` gives for some texts of a language and its model, added up over all texts."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {}
            for batch in batches:
                for lang, words in batch.groupby("lang")["words"]:
                    for low in range(0, len(words), COMPARED):
                        new = sums_of(words.iloc[low : low + COMPARED].tolist(), models[lang], known[lang][1])
                        sums[lang] = tuple(map(np.add, sums[lang], new)) if lang in sums else new
            rows = [(lang, k, total[k].tobytes(), size) for lang, (total, sizes) in sums.items() for k, size in enumerate(sizes.tolist()) if size]
            yield pd.DataFrame(rows, columns=["lang", "cluster", "total", "size"])

        return texts.mapInPandas(count, schema).groupBy("lang", "cluster").applyInPandas(add, schema).collect()

    signs = {lang: projection(len(words), seed) for lang, (words, _) in known.items()}
    started = summed(companions, signs)
    centres = {lang: first_centres(np.frombuffer(total), size, signs[lang]).astype(np.float32) for lang, _, total, size in started}
    for last in [False] * PASSES + [True]:
        sums = {lang: (np.zeros(c.shape), np.zeros(len(c), np.int64)) for lang, c in centres.items()}
        for lang, cluster, total, size in summed(cluster_sums, centres):
            sums[lang][0][cluster], sums[lang][1][cluster] = np.frombuffer(total), size
        moved = {lang: unit(total).astype(np.float32) for lang, (total, _) in sums.items()}
        if last or all(np.array_equal(moved[lang], centres[lang]) for lang in centres):
            break
        centres = moved
    return {lang: (centres[lang], subjects(*sums[lang])) for lang in centres}


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The distinct places that `words` have among the `known` ones."""
    at = np.searchsorted(known, words)
    at[at == len(known)] = 0
    return np.unique(at[known[at] == words]) if len(known) else at[:0]


def describe(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, source, lang, n_tokens (words) and topic.

    A topic column of `docs` is used as it is, as text. Without one, the topic is the number of the
    subject, among those of the text's language, that its words fit best; a text without words has
    topic -1.
    """
    given = "topic" in docs.columns
    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", *["topic"] * given)), "text"]
    docs = docs.select(*columns)
    known = {} if given else learn_words(docs)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, places = [], []
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                words = word_hashes(text, lower=True)
                tokens.append(len(words))
                if not given:
                    places.append(_places(words, known[lang or ""][0]) if len(words) else [])
            yield batch.drop(columns="text").assign(n_tokens=tokens, **({} if given else {"words": places}))

    kind = "topic string, n_tokens long" if given else "n_tokens long, words array<int>"
    texts = docs.mapInPandas(read, f"doc_id long, source string, lang string, {kind}")
    if given:
        return texts.select("doc_id", "source", "lang", "n_tokens", "topic")
    texts = checkpoint(texts)
    models = learn_topics(texts, known)
    first = {lang: CLUSTERS * i for i, lang in enumerate(sorted(known))}

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang = batch["lang"].fillna("")
            # Texts without a known word count to the most frequent topic of their language.
            topic = lang.map(first).where(batch["n_tokens"] > 0, -1).to_numpy(np.int64, copy=True)
            held = np.flatnonzero(batch["words"].map(len))
            for name, at in pd.Series(held).groupby(lang.to_numpy()[held]):
                centres, topics = models[name]
                for low in range(0, len(at), COMPARED):
                    own = at.to_numpy()[low : low + COMPARED]
                    topic[own] += topics[nearest(batch["words"].iloc[own].tolist(), centres, known[name][1])]
            yield batch[["doc_id", "source", "lang", "n_tokens"]].assign(topic=topic)

    return texts.mapInPandas(tell, "doc_id long, source string, lang string, n_tokens long, topic int")


def _with_targets(cells: DataFrame, targets: Mapping[str, Mapping], evenness: float) -> DataFrame:
    """Adds each cell's target share in every dimension, as columns `to_<dimension>` that sum to 1."""
    for name in DIMENSIONS:
        own = F.sum("tokens").over(Window.partitionBy(name))
        if name in targets:
            wanted = F.lit(0.0)
            for value, share in targets[name].items():
                wanted = F.when(F.col(name).eqNullSafe(F.lit(value)), F.lit(float(share))).otherwise(wanted)
        else:
            wanted = F.pow(own, F.lit(1 - evenness))
        # once per value: each cell takes its part of the value's share
        cells = cells.withColumn(f"to_{name}", F.when(own > 0, wanted).otherwise(0.0)).withColumn("part", F.when(own > 0, F.col("tokens") / own).otherwise(0.0))
        total = cells.agg(F.sum(F.col(f"to_{name}") * F.col("part"))).first()[0]
        cells = cells.withColumn(f"to_{name}", F.col(f"to_{name}") / (total or 1.0)).drop("part")
    return cells


def rake(cells: DataFrame, rounds: int = 6) -> DataFrame:
    """Adds `weight`: the cells' tokens raked to their targets, summing to about 1."""
    weight: Column = F.col("tokens").cast("double")
    cells = cells.withColumn("weight", weight)
    for _ in range(rounds):
        for name in DIMENSIONS:
            total = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"to_{name}") / total).otherwise(0.0))
    return cells


def _scale(cells: DataFrame, keep: float) -> float:
    """The factor on weight per token at which the kept tokens are expected to make up `keep` of all."""
    total, peak = cells.agg(F.sum("tokens"), F.max(F.col("weight") / F.col("tokens"))).first()
    if not total or not peak:
        return 1.0
    low, high = 0.0, 1e6 / peak
    for _ in range(4):  # each pass narrows the range 64-fold
        tries = np.geomspace(max(low, high * 1e-9), high, 65)
        expected = [F.sum(F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * float(c)) * F.col("tokens")) for c in tries]
        enough = [i for i, x in enumerate(cells.agg(*expected).first()) if x >= keep * total]
        at = enough[0] if enough else len(tries) - 1
        low, high = float(tries[max(0, at - 1)]), float(tries[at])
    return high


def mix_sources(
    docs: DataFrame, keep: float = 0.6, evenness: float = 0.3, targets: Mapping[str, Mapping] | None = None, seed: int = 11
) -> DataFrame:
    """Per row of `docs`: doc_id, source, lang, topic, n_tokens, probability and kept.

    `targets` gives wanted token shares by dimension and value. For a dimension without an entry,
    shares are raised to the power 1 - `evenness`, which lifts small values; a target for a missing
    value counts for nothing. `keep` is the expected share of all tokens that stays: an upper cell
    can't go beyond all its documents, so marginals are met as far as the text suffices.

    A null source or lang is a value of its own. Texts without words are kept, as they weigh nothing.
    The draw depends only on doc_id and seed, so repeated rows stay or go together.
    """
    rows = checkpoint(describe(docs))
    cells = rows.where("n_tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    raked = checkpoint(rake(_with_targets(checkpoint(cells), targets or {}, evenness)))
    factor = _scale(raked, keep)
    chance = F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * factor)
    known = raked.select(*(F.col(k).alias(f"_{k}") for k in DIMENSIONS), chance.alias("probability"))
    same = [rows[k].eqNullSafe(known[f"_{k}"]) for k in DIMENSIONS]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(1.0)
    return rows.join(known, same[0] & same[1] & same[2], "left").select(
        "doc_id", "source", "lang", "topic", "n_tokens", probability.alias("probability"), (drawn < probability).alias("kept")
    )
