"""Language identification: averaged embeddings of hashed letter groups and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.samples import labelled_sample
from keyfold.llm.staging import Shared

UNKNOWN = "und"
BUCKETS, DIMENSIONS = 1 << 16, 16
# Letters of a text handled at a time.
SLICE = 1 << 18


def subwords(text: str) -> np.ndarray:
    """Bucket numbers of all groups of two and three characters, case ignored."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(16)


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return power / power.sum(axis=-1, keepdims=True)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which the softmax gives the labels the highest likelihood."""
    if not len(labels):
        return 1.0
    loss = {t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    return float(min(loss, key=loss.get))


@dataclass
class LanguageModel:
    """``weights`` holds, for each bucket, its embedding times the softmax layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), SLICE):
            found = subwords(text[start : start + SLICE + 2])
            total, n = total + self.weights[found].sum(axis=0, dtype=np.float64), n + len(found)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 for a text without letters."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        return self.languages[best := int(chances.argmax())], float(chances[best])


def train(texts: list[str], labels: list[str], passage: int = 400, epochs: int = 4, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient descent; a fifth of the texts sets the temperature.

    Every epoch takes another random ``passage`` of each text, given in characters.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    own = np.array([languages.index(label) for label in labels])
    held = np.arange(len(texts)) % 5 == 4
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    learn = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(learn), max(1, len(learn) // 16)):
            starts = [int(rng.integers(max(1, len(texts[i]) - passage))) for i in part]
            found = [subwords(texts[i][at : at + passage]) for i, at in zip(part, starts, strict=True)]
            sizes = np.array([max(1, len(x)) for x in found])
            mean = np.array([embedding[x].sum(axis=0) for x in found]) / sizes[:, None]
            wrong = softmax(mean @ layer + bias)
            wrong[np.arange(len(part)), own[part]] -= 1
            back = wrong @ layer.T / sizes[:, None]
            layer -= step / 100 * mean.T @ wrong
            bias -= step / 1000 * wrong.sum(axis=0)
            np.add.at(embedding, np.concatenate(found), -step * np.repeat(back, [len(x) for x in found], axis=0))
    model = LanguageModel(languages, embedding @ layer, bias)
    judged = [i for i in np.flatnonzero(held) if texts[i]]
    scores = np.array([model.scores(texts[i]) for i in judged]).reshape(-1, len(languages))
    model.temperature = fitted_temperature(scores, own[judged])
    return model


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 600, passage: int = 400) -> LanguageModel:
    """Train on passages of ``passage`` characters from up to ``per_language`` documents of each language."""
    sample = labelled_sample(labelled, labelled, per_language, id_col, text_col, lang_col)
    return train(sample["text"].tolist(), sample["label"].tolist(), passage)


def identify_languages(docs: DataFrame, model: LanguageModel, reject_below: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and accepted.

    ``accepted`` is false where the calibrated probability is under ``reject_below``.
    Null texts, texts without letters, and all texts if the model has seen no labels,
    get ``und``, score 0 and are rejected. Columns of these names are replaced.
    """
    shared = Shared(docs.sparkSession, model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")
    judged = docs.withColumn("lang_pred", found(F.col(text_col)))
    return judged.withColumns(
        {"score": F.col("lang_pred.score"), "accepted": F.col("lang_pred.score") >= reject_below, "lang_pred": F.col("lang_pred.lang_pred")}
    )
