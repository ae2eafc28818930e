"""Tell the subjects of texts apart by their words.

Words are weighted by how few texts hold them. A spherical k-means over all texts groups them, and
clusters whose centres are alike are one subject, so a frequent subject stays whole, and texts
without distinct subjects are a single topic. Only the places where the clusters start come from a
few texts: these are averaged with their nearest neighbours, and averages far from each other start
a cluster each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Clusters to start with, and words that a model knows at most.
CLUSTERS, WORDS = 16, 4000
#: Numbers that an average of texts is projected to, and the share of texts that a word needs for a cluster to start there.
PROJECTED, HELD = 32, 0.01
#: Cosine from which two centres belong to one subject.
ALIKE = 0.35
#: Parts of 1 that weights are rounded to, so that sums are exact in any order.
UNIT = 1 << 20


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def nearest(texts: Sequence[np.ndarray], centres: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The cluster of each text, given as the places of its known words, of which it has one at least."""
    begins = np.cumsum([0, *map(len, texts[:-1])])
    return np.add.reduceat((centres * rarity).T[np.concatenate(texts)], begins, axis=0).argmax(axis=1)


def cluster_sums(texts: Sequence[np.ndarray], centres: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per cluster: the sum of its texts as unit vectors, in parts of 1/UNIT, and their number."""
    chosen, sizes, flat = nearest(texts, centres, rarity), [len(t) for t in texts], np.concatenate(texts)
    weights = rarity[flat].astype(float)
    norms = np.sqrt(np.add.reduceat(weights**2, np.cumsum([0, *sizes[:-1]])))
    cells = np.repeat(chosen, sizes) * len(rarity) + flat
    sums = np.bincount(cells, np.rint(weights / np.repeat(norms, sizes) * UNIT), centres.size)
    return sums.reshape(centres.shape), np.bincount(chosen, minlength=len(centres))


def projection(words: int, seed: int) -> np.ndarray:
    """Random signs per word; sums of texts keep their angles when multiplied by them, roughly."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], (PROJECTED, words))


def companions(texts: Sequence[np.ndarray], signs: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per known word: how many texts hold it, and their projected sum as unit vectors; in one row, with the number of texts."""
    sizes, flat = [len(t) for t in texts], np.concatenate(texts)
    begins = np.cumsum([0, *sizes[:-1]])
    weights = rarity[flat].astype(float)
    norms = np.sqrt(np.add.reduceat(weights**2, begins))
    sums = [np.bincount(flat, minlength=len(rarity)).astype(float)]
    for own in signs:
        projected = np.rint(np.add.reduceat(weights * own[flat], begins) / norms * UNIT)
        sums.append(np.bincount(flat, np.repeat(projected, sizes), len(rarity)))
    return np.concatenate(sums)[None], np.array([len(texts)])


def first_centres(sums: np.ndarray, size: int, signs: np.ndarray, steps: int = 10) -> np.ndarray:
    """Where the clusters start, from the `companions` of the words in all `size` texts."""
    held, *sums = sums.reshape(len(signs) + 1, -1)
    # Texts that share a very rare word are copies more often than a subject.
    x = unit(np.stack(sums, axis=1)[held >= min(HELD * size, held.max())])
    chosen = [int((x @ x.sum(axis=0)).argmax())]
    closest = x @ x[chosen[0]]
    while len(chosen) < min(CLUSTERS, len(x)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, x @ x[chosen[-1]])
    centres = x[chosen]
    for _ in range(steps):
        own = (x @ centres.T).argmax(axis=1)
        centres = unit(np.stack([x[own == k].sum(axis=0) for k in range(len(centres))]))
    return centres @ signs


def subjects(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The topic of each cluster, numbered by how many texts it holds; clusters that are alike share one."""
    group = np.arange(len(sums))
    while True:  # join the two most similar groups until none are alike
        names = np.unique(group)
        middles = unit(np.stack([sums[group == g].sum(axis=0) for g in names]))
        likeness = np.triu(middles @ middles.T, 1)
        a, b = np.unravel_index(likeness.argmax(), likeness.shape)
        if likeness[a, b] < ALIKE:
            break
        group[group == names[b]] = names[a]
    held = np.bincount(group, sizes, minlength=len(group))
    return np.argsort(np.argsort(-held, kind="stable"), kind="stable")[group]
