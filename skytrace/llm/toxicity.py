"""Toxicity scores from averaged subword embeddings.

A text is the bag of the character n-grams of its words. Each n-gram bucket has an embedding;
their average goes through a linear softmax, and both are trained together. Misspelt insults
share most n-grams with the words seen in training, so they score alike."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.ngrams import ngram_buckets

SIZES = range(3, 7)
BITS = 18


@dataclass
class ToxicityModel:
    """``weights[b]`` is what n-gram bucket b adds to the log-odds of a text that consists of
    it alone: its embedding times the difference of the two softmax columns."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null or empty text gets that of the bias."""
        grams = _grams(text)
        logit = self.bias + (float(self.weights[grams].mean()) if len(grams) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _grams(text: str | None) -> np.ndarray:
    return ngram_buckets((text or "").lower(), SIZES, BITS, within_words=True)


def _telling(bags: list[tuple[np.ndarray, np.ndarray, int]], least: float) -> np.ndarray:
    """Which buckets occur in clearly more or fewer toxic texts than others (chi-square of
    presence above ``least``). The rest keep a zero embedding, so chance differences among
    thousands of rare n-grams don't drown the few that matter."""
    texts = np.array([sum(label == k for *_, label in bags) for k in (0, 1)], float)
    clean, toxic = (np.bincount(np.concatenate([np.zeros(0, int), *(ids for ids, _, label in bags if label == k)]), minlength=1 << BITS) for k in (0, 1))
    share = (clean + toxic) / max(texts.sum(), 1)
    variance = share * (1 - share) * texts[0] * texts[1] / max(texts.sum(), 1)
    return (toxic - share * texts[1]) ** 2 > least * (variance + 0.05)


def fit(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 40, rate: float = 3.0, least_chi2: float = 20.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly with row-wise Adagrad. Without any text the model
    scores everything 0.5."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << BITS, dim), np.float32)
    softmax = rng.normal(0, 1, (dim, 2)).astype(np.float32)
    toxic_share = (np.sum(labels) + 1) / (len(labels) + 2)
    bias = np.log([1 - toxic_share, toxic_share])
    seen, seen_softmax, seen_bias = np.full(1 << BITS, 1e-10, np.float32), np.full((dim, 2), 1e-3, np.float32), np.ones(2)
    bags = []
    for text, label in zip(texts, labels, strict=True):
        ids, counts = np.unique(_grams(text), return_counts=True)
        bags.append((ids, (counts / max(counts.sum(), 1)).astype(np.float32), int(label)))
    telling = _telling(bags, least_chi2)
    bags = [(ids[telling[ids]], part[telling[ids]], label) for ids, part, label in bags]
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            ids, part, label = bags[k]
            mean = part @ vectors[ids]
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = softmax @ error
            step = np.outer(mean, error)
            seen_softmax += step**2
            softmax -= (0.1 * step / np.sqrt(seen_softmax)).astype(np.float32)
            seen_bias += error**2
            bias -= 0.1 * error / np.sqrt(seen_bias)
            seen[ids] += part**2 * float(back @ back)
            vectors[ids] -= np.outer(rate * part / np.sqrt(seen[ids]), back).astype(np.float32)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 4000, max_chars: int = 50_000) -> ToxicityModel:
    """Fit on the texts of at most ``max_rows`` labelled rows.

    A hash of the key picks them, so the choice doesn't depend on partitioning. Rows without
    text, key or label, and texts of over ``max_chars`` characters, aren't learned from."""
    picked = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .where("key is not null and label in (0, 1)")
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(max_rows)
    )
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .where(f"text is not null and length(text) <= {max_chars}")
        .join(F.broadcast(picked), "key")  # max_rows rows at most
        .orderBy(F.xxhash64("key"), "key", "label")
        .select("text", "label")
        .toPandas()
    )
    return fit(rows["text"].tolist(), rows["label"].tolist())


def toxicity_score(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its toxicity, 0 to 1, under ``model``."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in text], dtype="float64")

    return score
