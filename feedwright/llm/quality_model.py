"""Score the quality of whole documents with a small byte-level convolutional network.

A document is cut into overlapping chunks that together cover all its bytes. Learned filters slide
over each chunk; every filter keeps its strongest response there. The mean and the maximum of these
over all chunks give one probability. Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.sampling import smallest_hashes

CHUNK, OVERLAP = 1024, 64
FILTERS, WIDTH, STRIDE, DEPTH = 32, 12, 4, 8
#: Chunks whose responses are computed together.
TOGETHER = 64


def chunks_of(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes in rows of CHUNK, each starting OVERLAP before the last one ends."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros((n - 1) * step + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    bytes_in: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    bias: np.ndarray
    weights: np.ndarray  # for the mean and the maximum of each filter
    offset: np.ndarray

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """Every STRIDE-th window of each chunk as a row of WIDTH * DEPTH numbers."""
        x = self.bytes_in[chunks].reshape(len(chunks), -1)
        return np.lib.stride_tricks.sliding_window_view(x, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter per chunk, and the window that gave it."""
        out = self.windows(chunks) @ self.filters
        at = out.argmax(axis=1)
        best = np.take_along_axis(out, at[:, None], axis=1)[:, 0]
        return np.maximum(best + self.bias, 0), at

    def combine(self, responses: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The mean and the maximum over each document's chunks, which begin at `begins`."""
        n = np.diff(np.append(begins, len(responses)))[:, None]
        return np.hstack([np.add.reduceat(responses, begins) / n, np.maximum.reduceat(responses, begins)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        scores, waiting, held = [], [], 0

        def flush() -> None:
            begins = np.cumsum([0, *(len(c) for c in waiting[:-1])])
            every = np.concatenate(waiting)
            parts = [self.respond(every[i : i + TOGETHER])[0] for i in range(0, len(every), TOGETHER)]
            logit = self.combine(np.vstack(parts), begins) @ self.weights + self.offset
            scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            waiting.clear()

        for text in texts:
            waiting.append(chunks_of(text))
            held += len(waiting[-1])
            if held >= 8 * TOGETHER:
                flush()
                held = 0
        if waiting:
            flush()
        return np.concatenate(scores) if scores else np.zeros(0)


def fit_network(texts: list[str | None], labels: np.ndarray, steps: int = 900, batch: int = 32, seed: int = 5) -> ByteNetwork:
    """Train on whole texts by stochastic gradient descent with Adam; classes are drawn alike often."""
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    net = ByteNetwork(
        normal(0.5, 256, DEPTH), normal((WIDTH * DEPTH) ** -0.5, WIDTH * DEPTH, FILTERS), np.zeros(FILTERS, np.float32),
        normal(0.05, 2 * FILTERS), np.zeros(1, np.float32),
    )
    names = [f.name for f in fields(net)]
    first, second = ({k: np.zeros_like(getattr(net, k)) for k in names} for _ in range(2))
    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        cut = [chunks_of(texts[i]) for i in chosen]
        # Of a very long text, a step sees some chunks, others in other steps.
        cut = [c if len(c) <= 8 else c[rng.choice(len(c), 8, replace=False)] for c in cut]
        begins, sizes = np.cumsum([0, *(len(c) for c in cut[:-1])]), np.array([len(c) for c in cut])
        chunks = np.concatenate(cut)
        responses, at = net.respond(chunks)
        joined = net.combine(responses, begins)
        error = (1 / (1 + np.exp(-np.clip(joined @ net.weights + net.offset, -30, 30))) - labels[chosen]) / batch
        back = error[:, None] * net.weights
        owner = np.repeat(np.arange(len(cut)), sizes)
        is_max = responses == joined[owner, FILTERS:]
        d = (back[owner, :FILTERS] / sizes[owner, None] + back[owner, FILTERS:] * is_max) * (responses > 0)
        seen = np.take_along_axis(net.windows(chunks), at[:, :, None], axis=1)  # chunk, filter, window
        flow = (d[:, :, None] * net.filters.T[None]).reshape(-1, DEPTH)
        place = (at[:, :, None] * STRIDE + np.arange(WIDTH)).reshape(len(chunks), -1)
        to = np.take_along_axis(chunks, place, axis=1).ravel()
        gradients = {
            "bytes_in": np.stack([np.bincount(to, flow[:, k], 256) for k in range(DEPTH)], axis=1),
            "filters": np.einsum("cf,cfw->wf", d, seen),
            "bias": d.sum(axis=0),
            "weights": error @ joined + 1e-4 * net.weights,
            "offset": error.sum(keepdims=True),
        }
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k in names:
            first[k] = 0.9 * first[k] + 0.1 * gradients[k]
            second[k] = 0.99 * second[k] + 0.01 * gradients[k] ** 2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
            setattr(net, k, (getattr(net, k) - rate * move).astype(np.float32))
    return net


def train(
    docs: DataFrame, labels: DataFrame | None = None, label: str = "quality", sample: int = 4000, seed: int = 3
) -> ByteNetwork | None:
    """Fit a network on at most `sample` labelled texts, in one task; None without both classes.

    The labels are a column of `docs`, or of `labels`, which has them by doc_id.

    The sample holds up to half of each class: the rows with the smallest hashes of their ids. Rows
    whose label is neither 0 nor 1 are left out; a null text is empty.
    """

    def known(docs: DataFrame) -> DataFrame:
        labelled = docs if labels is None else docs.join(labels.select("doc_id", label), "doc_id")
        return labelled.where(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("int"))

    ids = smallest_hashes(known(docs.drop("text")), "label", sample // 2, seed).drop("n")
    # The ids are bounded by the sample size, so they can go to every task, and no other texts meet their labels.
    few = docs.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = known(few).join(F.broadcast(ids), ["doc_id", "label"]).select("doc_id", "label", "text")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["doc_id", "label", "text"]), *batches], ignore_index=True).sort_values("doc_id")
        if rows["label"].nunique() == 2:
            net = fit_network(rows["text"].tolist(), rows["label"].to_numpy(int))
            yield pd.DataFrame({f.name: [getattr(net, f.name).tobytes()] for f in fields(net)})

    found = texts.repartition(1).mapInPandas(fit, ", ".join(f"{f.name} binary" for f in fields(ByteNetwork))).collect()
    if not found:
        return None
    shapes = {"bytes_in": (256, DEPTH), "filters": (-1, FILTERS), "bias": -1, "weights": -1, "offset": -1}
    return ByteNetwork(**{k: np.frombuffer(found[0][k], np.float32).reshape(shape) for k, shape in shapes.items()})


def score_quality(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Per row of `docs`: doc_id, score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Only the text is read, all of it. Null and empty texts get the score of an empty text; without
    a network every score is 0.5.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = net.score(batch["text"].tolist()) if net else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score.astype(float), "predicted": (score >= 0.5).astype(int)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(predict, "doc_id long, score double, predicted int")
