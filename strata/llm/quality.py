"""Quality classification by attention over passages.

A document is a bag of passages with one label.  Each passage is encoded, gated
attention decides how much it counts, and the weighted sum of the encodings is
scored.  So one page of junk inside a long text can decide its score, and the
label never has to say where the junk is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import code_points, forget, runs, table_of, word_hashes

PASSAGE_CHARS = 1000
# The model is fitted on so many labelled documents at most, the first by a hash of their ids.
TRAINING_DOCUMENTS = 6000

# Kinds of characters: rows of CHARACTERS, then what str methods tell.
CHARACTERS = (" ", "\n", ".", ",", "!?", "|", "#$%&*<>@^~=+_\\", "'\"-:;()[]{}/")
KINDS = len(CHARACTERS) + 5
# Words and pairs of words are compared with so many before them.
REPEAT_WORDS = 16
FEATURES = KINDS ** 2 + 4

HIDDEN, ATTENTION = 32, 16


@cache
def _kinds() -> np.ndarray:
    def kind(char: str) -> int:
        for i, chars in enumerate(CHARACTERS):
            if char in chars:
                return i + 1
        return len(CHARACTERS) + (1 if char.isupper() else 2 if char.isalpha() else
                                  3 if char.isdigit() else 4)
    return table_of(kind)


def passages(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a run of texts, and how many each text has.

    A text is cut into equal parts of at most PASSAGE_CHARS; an empty text has
    one empty passage.  Features are the shares of neighbouring kinds of
    characters, of repeated words and pairs of words, and the length.
    """
    codes, ends = code_points(run)
    sizes = np.diff(ends, prepend=-1)
    parts = -(-sizes // PASSAGE_CHARS)
    text = np.repeat(np.arange(len(run)), parts)
    nth = np.arange(len(text)) - (np.cumsum(parts) - parts)[text]
    begins = (ends - sizes + 1)[text] + nth * sizes[text] // parts[text]
    lengths = np.diff(np.append(begins, len(codes)))
    passage = np.repeat(np.arange(len(text), dtype=np.int64), lengths)

    kinds = _kinds()[codes].astype(np.int64)
    pairs = passage * KINDS ** 2 + np.append(0, kinds[:-1]) * KINDS + kinds
    n = np.bincount(pairs, minlength=len(text) * KINDS ** 2).reshape(len(text), -1)

    hashes, first = word_hashes(codes)
    owner = np.searchsorted(ends, first)
    two = hashes[:-1] * np.uint64(3) + hashes[1:] if len(hashes) else hashes
    again, pair_again = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    for lag in range(1, REPEAT_WORDS + 1):
        same = owner[lag:] == owner[:-lag]
        again[lag:] |= same & (hashes[lag:] == hashes[:-lag])
        pair_again[lag:-1] |= same[:-1] & (two[lag:] == two[:-lag])
        if lag == 1:
            next_again = again.copy()
    place = passage[first]
    words = np.maximum(np.bincount(place, minlength=len(text)), 1)
    repeats = [np.bincount(place, x, len(text)) / words for x in (next_again, again, pair_again)]
    features = np.column_stack([n / lengths[:, None], *repeats, np.log1p(lengths) / 7])
    return features.astype(np.float32), parts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages, fitted by gradient descent with Adam."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "bias": (HIDDEN,), "value": (HIDDEN, ATTENTION),
                  "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION,), "score": (HIDDEN,), "base": (1,)}
        self.weights = {k: random.normal(0, s[0] ** -0.5, s) * (k not in ("bias", "base", "score"))
                        for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        bag = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(((x - self.mean) / self.scale) @ w["encode"] + w["bias"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        energy = (value * gate) @ w["weigh"]
        power = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention = power / np.add.reduceat(power, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * h, starts)
        return {"bag": bag, "starts": starts, "h": h, "value": value, "gate": gate,
                "attention": attention, "pooled": pooled,
                "p": _sigmoid(pooled @ w["score"] + w["base"])}

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, counts)
        bag, h, value, gate, a = (f[k] for k in ("bag", "h", "value", "gate", "attention"))
        error = (f["p"] - labels) / len(labels)
        pull = (error[:, None] * w["score"])[bag]
        gain = (h * pull).sum(axis=1)
        energy = a * (gain - np.add.reduceat(a * gain, f["starts"])[bag])
        through = energy[:, None] * w["weigh"]
        to_value = through * gate * (1 - value ** 2)
        to_gate = through * value * gate * (1 - gate)
        to_h = (a[:, None] * pull + to_value @ w["value"].T + to_gate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": ((x - self.mean) / self.scale).T @ to_h, "bias": to_h.sum(axis=0),
                "value": h.T @ to_value, "gate": h.T @ to_gate, "weigh": (value * gate).T @ energy,
                "score": f["pooled"].T @ error, "base": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 25,
            batch: int = 128, rate: float = 0.003, decay: float = 1e-4) -> AttentionModel:
        """Learn from bags: ``counts`` rows of ``x`` for each label.  Without bags, all score 0.5."""
        if not len(labels):
            return self
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.01
        starts, random, step = np.cumsum(counts) - counts, np.random.default_rng(1), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                own, step = order[at:at + batch], step + 1
                rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in own])
                for k, g in self._gradients(x[rows], counts[own], labels[own]).items():
                    g = g + decay * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g ** 2
                    self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def predict(self, run: list[str]) -> np.ndarray:
        """The chance of label 1 for each text of a run."""
        return self._forward(*passages(run))["p"] if run else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text",
          max_documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit the model on ``labels`` (doc_id, label 0 or 1) of ``docs``.

    Uses every label up to ``max_documents``, beyond that the first by a hash
    of the ids.  Rows with a null id or label do not count.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            at = 0
            for run in runs(batch["text"]):
                x, counts = passages(run)
                cuts = np.cumsum(counts)[:-1]
                yield pd.DataFrame({"label": batch["label"].array[at:at + len(run)],
                                    "x": [part.tobytes() for part in np.split(x, cuts)]})
                at += len(run)

    # At most max_documents rows are broadcast and sent back.
    found = (docs.select("doc_id", F.col(text_column).alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("label", "text").mapInPandas(encode, "label double, x binary").toPandas())
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in found["x"]]
    order = sorted(range(len(bags)), key=lambda i: (found["label"][i], found["x"][i]))
    x = np.concatenate([bags[i] for i in order]) if bags else np.zeros((0, FEATURES), np.float32)
    return AttentionModel().fit(x, np.array([len(bags[i]) for i in order], int),
                                found["label"].to_numpy()[order])


def score(docs: DataFrame, model: AttentionModel, text: Column) -> Column:
    """A column with the chance that a whole text is of label 1; null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget()
        for batch in texts:
            yield pd.Series(np.concatenate([shared.value.predict(run) for run in runs(batch)] or [[]]))

    return predict.asNondeterministic()(text)
