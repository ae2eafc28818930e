"""Predict the language of a text with interpolated Kneser-Ney models over its letters.

Each language has a character model. The n-grams of all languages lie in one sorted array of
64-bit keys per order, beside their log-probabilities in every language. The language with the
lowest cross-entropy per letter wins; a text that all models find strange is marked as rejected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.sampling import smallest_hashes

ORDER = 4
UNKNOWN = "und"
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or a space."""
    table = np.full(65536, _SPACE, np.uint64)
    for c in range(65536):
        if chr(c).isalpha():
            table[c] = min(ord(chr(c).lower()[0]), 65535)
    return table


def letters(text: str | None) -> np.ndarray:
    """The text's letters in lower case, everything between two words as one space; empty without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    found = _letters()[np.minimum(codes, 65535)]
    for i in np.flatnonzero(codes > 65535):  # letters beyond the basic plane share one symbol
        found[i] = 65535 if chr(codes[i]).isalpha() else _SPACE
    found = np.concatenate([[np.uint64(_SPACE)], found, [np.uint64(_SPACE)]])
    found = found[1:][(found[1:] != _SPACE) | (found[:-1] != _SPACE)]
    return np.concatenate([np.full(1, _SPACE, np.uint64), found]) if len(found) else found


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-grams that end at each letter, packed 16 bits a letter; the first are padded with spaces."""
    padded = np.concatenate([np.full(order - 1, _SPACE, np.uint64), codes])
    key = np.zeros(len(codes), np.uint64)
    for i in range(order):
        key = key << np.uint64(16) | padded[i : i + len(codes)]
    return key


@dataclass
class LanguageModels:
    """Per order 1 to ORDER: sorted `keys`, `log_p` (a column per language), and for the contexts of
    the next order `contexts` with their backoff weights `log_b`."""

    languages: list[str]
    keys: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_b: list[np.ndarray]
    sharpness: float = 1.0
    most_strange: float = np.inf

    def cross_entropy(self, text: str | None) -> np.ndarray | None:
        """Nats per letter in each language; None without letters."""
        codes = letters(text)
        if not len(codes):
            return None
        grams, counts = np.unique(_grams(codes, ORDER), return_counts=True)
        total, backoff = np.zeros(len(self.languages)), np.zeros((len(grams), len(self.languages)), np.float32)
        for order in range(ORDER, 0, -1):
            keys = self.keys[order - 1]
            own = grams & np.uint64((1 << 16 * order) - 1)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[at] == own
            total -= counts[hit] @ (self.log_p[order - 1][at[hit]] + backoff[hit])
            grams, counts, backoff, own = grams[~hit], counts[~hit], backoff[~hit], own[~hit]
            if not len(grams):
                break
            if order > 1:
                known, context = self.contexts[order - 1], own >> np.uint64(16)
                at = np.minimum(np.searchsorted(known, context), len(known) - 1)
                backoff += np.where((known[at] == context)[:, None], self.log_b[order - 1][at], 0)
        if len(grams):  # letters that no language has
            total -= counts @ (backoff + np.float32(np.log(1e-6)))
        return total / len(codes)


def _merged(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All keys of several (keys, values) tables and, for each table, its row per key or -1."""
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    rows = []
    for k, _ in tables:
        at = np.minimum(np.searchsorted(k, keys), len(k) - 1)
        rows.append(np.where(k[at] == keys, at, -1))
    return keys, rows


def fit_models(samples: dict[str, list[np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from the letters of each language's texts."""
    languages = sorted(samples)
    counts: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
    for language in languages:
        keys, n = np.unique(np.concatenate([_grams(x, ORDER) for x in samples[language]]), return_counts=True)
        for order in range(ORDER, 0, -1):
            counts[order - 1].append((keys, n))
            # lower orders count in how many different contexts an n-gram occurs
            keys, n = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
    out = LanguageModels(languages, [], [], [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)), np.float32)])
    lower = None
    for order in range(1, ORDER + 1):
        tables = counts[order - 1]
        keys, rows = _merged(tables)
        context = keys >> np.uint64(16)
        contexts, of = np.unique(context, return_inverse=True)
        p, b = np.zeros((len(keys), len(languages))), np.ones((len(contexts), len(languages)))
        for i, (_, n) in enumerate(tables):
            count = np.where(rows[i] >= 0, n[rows[i]], 0).astype(float)
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            total = np.bincount(of, count, len(contexts))
            kinds = np.bincount(of, count > 0, len(contexts))
            b[:, i] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            below = 1 / 65536 if lower is None else lower[1][np.searchsorted(lower[0], keys & np.uint64((1 << 16 * (order - 1)) - 1)), i]
            p[:, i] = np.maximum(count - discount, 0) / np.maximum(total[of], 1) + b[of, i] * below
        lower = (keys, p)
        out.keys.append(keys)
        out.log_p.append(np.log(p).astype(np.float32))
        if order > 1:
            out.contexts.append(contexts)
            out.log_b.append(np.log(np.maximum(b, 1e-6)).astype(np.float32))
    return out


def _calibrate(models: LanguageModels, held: list[tuple[str, np.ndarray]]) -> None:
    """Choose how sharply entropies turn into a score, and beyond which entropy a text is strange."""
    if not held:
        return
    entropy = np.array([h for _, h in held])
    right = np.array([models.languages.index(language) for language, _ in held])
    gap = entropy - entropy[np.arange(len(held)), right][:, None]
    loss = {s: np.log(np.exp(-np.clip(s * gap, -50, 50)).sum(axis=1)).mean() for s in (1, 2, 4, 8, 16, 32)}
    models.sharpness = min(loss, key=loss.get)
    models.most_strange = float(np.quantile(entropy.min(axis=1), 0.995))


def train(labelled: DataFrame, docs_per_language: int = 400, seed: int = 7) -> bytes:
    """Fit the models on at most `docs_per_language` whole texts a language, in one task.

    The texts are those with the smallest hashes of their ids, so the sample doesn't depend on how
    rows are stored; every fifth one is held back to calibrate the score. Rows without text or lang
    are left out.
    """
    known = labelled.where("text is not null and lang is not null")
    chosen = smallest_hashes(known, "lang", docs_per_language, seed)
    # The ids are bounded by the sample size, so they can go to every task.
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["lang", "text", "n"]), *batches], ignore_index=True)
        samples: dict[str, list[np.ndarray]] = {}
        for lang, text in rows.loc[rows["n"] % 5 != 0, ["lang", "text"]].itertuples(index=False):
            if len(codes := letters(text)):
                samples.setdefault(lang, []).append(codes)
        if not samples:
            return
        models = fit_models(samples)
        held = rows[(rows["n"] % 5 == 0) & rows["lang"].isin(models.languages)]
        scored = [(lang, models.cross_entropy(text)) for lang, text in held[["lang", "text"]].itertuples(index=False)]
        _calibrate(models, [x for x in scored if x[1] is not None])
        yield pd.DataFrame({"model": [pickle.dumps(models)]})

    found = sample.repartition(1).mapInPandas(fit, "model binary").collect()
    return bytes(found[0][0]) if found else b""


def identify_language(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred, score (0 to 1) and rejected.

    `und` with a score of 0 stands for texts that are null or without a letter, and for all texts
    if there was nothing to learn from. Every text is read whole; nothing but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = pickle.loads(shared.value) if shared.value else None
        for batch in batches:
            rows = []
            for text in batch["text"]:
                entropy = models.cross_entropy(text) if models else None
                if entropy is None:
                    rows.append((UNKNOWN, 0.0, True))
                else:
                    best = int(entropy.argmin())
                    odds = np.exp(-np.minimum(models.sharpness * (entropy - entropy[best]), 50)).sum()
                    rows.append((models.languages[best], 1 / odds, bool(entropy[best] > models.most_strange)))
            out = pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(predict, schema)
