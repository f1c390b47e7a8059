"""Document quality: random-indexing word vectors, pooled, and a small two-layer network.

A word's vector is the sum of fixed random vectors of the words around it. Words that
the sample doesn't know stand for their shape (capitals, digits, signs ...), and a word
that repeats the one before stands for a repetition. So the vectors also describe how a
text is written, not only what about.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.language import fitted_temperature, softmax
from keyfold.llm.samples import labelled_sample
from keyfold.llm.staging import Shared

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
SHAPES = ["<again>", "<capitals>", "<capital>", "<word>", "<number>", "<signs>"]
WORDS, DIMENSIONS, AROUND, HIDDEN = 2000, 64, 2, 16
# Characters of a text handled at a time.
SLICE = 1 << 20


def shape(token: str) -> str:
    if token.isdigit():
        return "<number>"
    if not token.isalpha():
        return "<signs>"
    if len(token) > 1 and token.isupper():
        return "<capitals>"
    return "<capital>" if token[0].isupper() else "<word>"


class Vocabulary(dict):
    """Number of each token; an unknown one gets that of its shape."""

    def __missing__(self, token: str) -> int:
        return self[shape(token)]

    def numbers(self, text: str) -> np.ndarray:
        tokens = TOKEN.findall(text)
        found = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        found[1:][np.fromiter(map(eq, tokens, tokens[1:]), bool, max(0, len(tokens) - 1))] = self["<again>"]
        return found


@dataclass
class QualityModel:
    words: Vocabulary
    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean vector of the text's words; zero if it has none."""
        counts = np.zeros(len(self.vectors))
        for start in range(0, len(text or ""), SLICE):
            counts += np.bincount(self.words.numbers(text[start : start + SLICE]), minlength=len(counts))
        return counts @ self.vectors / max(1, counts.sum())

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1 for each row of pooled vectors."""
        if not self.layers:
            return np.full(len(pooled), 0.5)
        return softmax(forward(self.layers, pooled)[1] / self.temperature)[:, 1]


def forward(layers: list[np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def word_vectors(texts: list[str], rng: np.random.Generator) -> tuple[Vocabulary, np.ndarray]:
    """Vocabulary of the most frequent tokens, and the sum of random vectors around each."""
    seen = Counter(token for text in texts for token in TOKEN.findall(text) if shape(token) != "<capitals>")
    words = Vocabulary({token: n for n, token in enumerate([*SHAPES, *(token for token, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:WORDS])])})
    size, together = len(words), np.zeros(len(words) ** 2)
    for text in texts:
        own = words.numbers(text)
        for step in range(1, AROUND + 1):
            both = own[:-step] * size + own[step:]
            np.add.at(together, both, 1)
    counts = together.reshape(size, size)
    index = rng.choice([-1.0, 0.0, 1.0], (size, DIMENSIONS), p=[0.1, 0.8, 0.1])
    vectors = np.log1p(counts + counts.T) @ index + index
    return words, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def train(texts: list[str], labels: list[int], epochs: int = 400, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit the network with Adam; a fifth of the texts sets the temperature."""
    rng = np.random.default_rng(seed)
    model = QualityModel(*word_vectors(texts, rng))
    if len(set(labels)) < 2:
        return model
    inputs, own = np.array([model.pooled(text) for text in texts]), np.array(labels)
    held = np.arange(len(texts)) % 5 == 4
    x, target = inputs[~held], np.eye(2)[own[~held]]
    scale = 1 / np.maximum(x.std(axis=0), 0.1 * x.std() + 1e-9)
    layers = [rng.normal(0, 0.2, (DIMENSIONS, HIDDEN)) * scale[:, None], np.zeros(HIDDEN), rng.normal(0, 0.2, (HIDDEN, 2)), np.zeros(2)]
    layers[1] = -x.mean(axis=0) @ layers[0]
    speeds = [rate * scale[:, None], rate, rate, rate]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, epochs + 1):
        hidden, out = forward(layers, x)
        wrong = (softmax(out) - target) / len(x)
        below = wrong @ layers[2].T * (1 - hidden**2)
        slopes = [x.T @ below + 1e-4 * layers[0] / scale[:, None] ** 2, below.sum(axis=0), hidden.T @ wrong + 1e-4 * layers[2], wrong.sum(axis=0)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            layers[k] = layers[k] - speeds[k] * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-9)
    model.layers = layers
    model.temperature = fitted_temperature(forward(layers, inputs[held])[1], own[held])
    return model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = 1500
) -> QualityModel:
    """Train on up to ``per_label`` documents that ``labels`` marks 0, and as many that it marks 1."""
    sample = labelled_sample(docs, labels.where(F.col(label_col).isin(0, 1)), per_label, id_col, text_col, label_col)
    return train(sample["text"].tolist(), sample["label"].astype(int).tolist())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with score, the probability of label 1, and predicted, 1 from ``threshold`` on.

    Null texts count as empty and are scored too. If the model has not seen both
    labels, every score is 0.5. Columns of these names are replaced.
    """
    shared = Shared(docs.sparkSession, model)

    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype="float64")
        return pd.Series(shared.value.chances(np.array([shared.value.pooled(text) for text in texts])))

    scored = docs.withColumn("score", F.pandas_udf(score, "double")(F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
