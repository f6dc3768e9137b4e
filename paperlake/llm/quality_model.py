"""A quality classifier that reads a text passage by passage: attention-based multiple-instance learning.

Only whole documents have labels, but what spoils one may be a single passage. Each passage is encoded as a vector; a gate learned
from the document labels weighs the passages; the weighted sum is scored. So one bad passage among many good ones can
decide, and no passage needs a label of its own.

A passage is described by the share of each byte value, of each pair of byte classes that follow each other, and of words that
repeat the word before them, and by how full it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.byte_text import buffer_of, chunks, words_of

PASSAGE_BYTES = 512
# Labelled documents that a model is fitted on at most, drawn by a hash of their id.
FIT_DOCUMENTS = 6000
_CHUNK_BYTES = 1 << 19

# Blank, line end, digit, capital, small letter, byte beyond ASCII, full stop or comma, other sign.
_CLASS = np.full(256, 7, np.int64)
_CLASS[[0x20, 0x09]] = 0
_CLASS[0x0A:0x0E] = 1
_CLASS[0x30:0x3A] = 2
_CLASS[0x41:0x5B] = 3
_CLASS[0x61:0x7B] = 4
_CLASS[0x80:] = 5
_CLASS[[0x2C, 0x2E]] = 6
FEATURES = 256 + 64 + 2


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of all passages, and the first passage of each text (one more than texts); an empty text has one, all zero.

    The last passage of a text may be shorter than the others.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    passage = np.repeat(first[:-1], sizes) + place // PASSAGE_BYTES
    total = int(first[-1])
    single = np.bincount(passage * 256 + data, minlength=total * 256).reshape(total, 256)
    kinds = _CLASS[data]
    same = passage[1:] == passage[:-1]
    pairs = np.bincount((passage[1:] * 64 + kinds[:-1] * 8 + kinds[1:])[same], minlength=total * 64).reshape(total, 64)
    length = np.maximum(1, single.sum(axis=1, keepdims=True))
    words = words_of(data, offsets)
    of_word = passage[words.starts]
    again = of_word[1:][(words.codes[1:] == words.codes[:-1]) & (of_word[1:] == of_word[:-1])]
    repeats = np.bincount(again, minlength=total) / np.maximum(1, np.bincount(of_word, minlength=total))
    return np.hstack([np.sqrt(np.hstack([single, pairs]) / length), repeats[:, None], length / PASSAGE_BYTES]).astype(np.float32), first


@dataclass
class PassageModel:
    """``encode``: features to passage vectors; ``see`` and ``gate``: vectors to attention; ``out``: the weighted vector to a score."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int, width: int = 32, attention: int = 16) -> PassageModel:
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, width), "encode_0": (width,), "see": (width, attention), "gate": (width, attention), "weigh": (attention,), "out": (width,), "out_0": (1,)}
        return cls({name: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32) * (not name.endswith("_0")) for name, shape in shapes.items()})

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        seen, gate = np.tanh(h @ w["see"]), 1 / (1 + np.exp(-h @ w["gate"]))
        pull = (seen * gate) @ w["weigh"]
        counts = np.diff(first)
        share = np.exp(pull - np.repeat(np.maximum.reduceat(pull, first[:-1]), counts))
        share /= np.repeat(np.add.reduceat(share, first[:-1]), counts)
        whole = np.add.reduceat(h * share[:, None], first[:-1])
        score = 1 / (1 + np.exp(-np.clip(whole @ w["out"] + w["out_0"], -60, 60)))
        return {"h": h, "seen": seen, "gate": gate, "share": share, "whole": whole, "score": score}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)["score"]

    def slopes(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w, f = self.weights, self._forward(x, first)
        counts = np.diff(first)
        off = ((f["score"] - labels) / len(labels)).astype(np.float32)
        of_whole = np.repeat(off[:, None] * w["out"], counts, axis=0)
        of_share = (of_whole * f["h"]).sum(axis=1)
        of_pull = f["share"] * (of_share - np.repeat(np.add.reduceat(of_share * f["share"], first[:-1]), counts))
        both = of_pull[:, None] * w["weigh"]
        of_see = both * f["gate"] * (1 - f["seen"] ** 2)
        of_gate = both * f["seen"] * f["gate"] * (1 - f["gate"])
        of_h = (of_whole * f["share"][:, None] + of_see @ w["see"].T + of_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ of_h, "encode_0": of_h.sum(axis=0), "see": f["h"].T @ of_see, "gate": f["h"].T @ of_gate,
            "weigh": (f["seen"] * f["gate"]).T @ of_pull, "out": f["whole"].T @ off, "out_0": off.sum(keepdims=True),
        }


def fit(texts: list[str], labels: list[int], seed: int = 0, epochs: int = 30, batch: int = 64, rate: float = 3e-3) -> PassageModel:
    """Fits a model by Adam on document labels (0 or 1). Without any text, every score is a half."""
    model = PassageModel.fresh(seed)
    if not texts:
        model.weights = {name: w * 0 for name, w in model.weights.items()}
        return model
    # In chunks, as the features take up less room than what they are computed from.
    parts = [passages(part, cuts) for _, part, cuts in chunks(*buffer_of(pa.array(texts, pa.string())), _CHUNK_BYTES)]
    x, first = np.concatenate([x for x, _ in parts]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(first) for _, first in parts]))])
    del parts
    y, random = np.asarray(labels, np.float32), np.random.default_rng(seed)
    mean, square = ({name: np.zeros_like(w) for name, w in model.weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(y))
        for begin in range(0, len(y), batch):
            own, step = order[begin:begin + batch], step + 1
            counts = (first[own + 1] - first[own])
            ends = np.cumsum(counts)
            rows = np.arange(ends[-1]) + np.repeat(first[own] - (ends - counts), counts)
            for name, slope in model.slopes(x[rows], np.concatenate([[0], ends]), y[own]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope**2 - square[name])
                pace = rate * (1 - epoch / epochs) / (1 - 0.9**step)
                model.weights[name] -= (pace * mean[name] / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def is_blank(model: PassageModel) -> bool:
    """Whether a model was fitted without any text, so that it can't tell documents apart."""
    return not any(w.any() for w in model.weights.values())


def fit_documents(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS, seed: int = 0) -> PassageModel:
    """Fits a model on the texts of ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, quality).

    At most ``limit`` labelled documents are used, drawn by a hash of their id. Null ids and labels are left out; of several
    labels for a document the smallest counts. Columns other than these are ignored.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    drawn = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return fit([row.text for row in rows], [row.quality for row in rows], seed)


def quality_score(text: Column, model: PassageModel) -> Column:
    """The score of a whole text from 0 to 1; a null text is empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = buffer_of(texts)
        found = [model.scores(*passages(part, cuts)) for _, part, cuts in chunks(data, offsets, _CHUNK_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *found]).astype(np.float64))

    return score(text)
