"""Quality rules: a few counts per text, and a likelihood ratio of hashed n-grams between
trusted documents and the whole corpus."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.ngrams import ngram_buckets
from skytrace.operators.enrich import bounded_broadcast

SIZES = range(4, 5)
BITS = 16
#: How many n-grams of trusted text it takes to outweigh the corpus's shares.
PRIOR = 1_000_000
SPACES = " \t\n\v\f\r"
_ODD = np.random.default_rng(5).integers(1 << 62, size=5, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words)) + np.uint64(1)
    ids = (ids * np.uint64(0x9E3779B97F4A7C15)) ^ (ids << np.uint64(31))
    codes = sum(ids[i : n + i] * _ODD[i] for i in range(window))
    _, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    again = np.flatnonzero(counts[which] > 1)
    edges = np.bincount(again, minlength=len(words) + 1)[: len(words) + 1] - np.bincount(again + window, minlength=len(words) + 1)[: len(words) + 1]
    return int((np.cumsum(edges) > 0).sum())


def _count_rows(text: pd.Series) -> pd.DataFrame:
    """Counts over a whole text; words are runs of anything but ASCII white space. Null and
    empty texts have zeros."""
    rows = []
    for x in text:
        x = x or ""
        words = x.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
        lines = Counter(x.split("\n"))
        repeats = sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(SPACES))
        rows.append((len(words), len(x) - sum(map(x.count, SPACES)), sum(map(x.count, "#*$%&|<>")), repeats, repeated_words(words)))
    return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def text_counts(text: Column | str) -> Column:
    """The columns of ``_count_rows`` as one struct."""
    return F.pandas_udf(_count_rows, "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>")(text)


@dataclass
class TargetRatio:
    """``ratio[b]``: log of how much likelier n-gram bucket b is in trusted text than in the
    corpus."""

    ratio: np.ndarray

    def score(self, text: str | None) -> float:
        """Mean log-likelihood ratio per n-gram; 0 for texts too short to have any."""
        grams = ngram_buckets(text or "", SIZES, BITS)
        return float(self.ratio[grams].mean()) if len(grams) else 0.0


def fit_ratio(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> TargetRatio:
    """Count the n-grams of every document, and of the trusted ones among them: all with
    label 1."""
    trusted = labels.where(F.col(label) == 1).select(F.col(key).alias("key")).where("key is not null").distinct().withColumn("trusted", F.lit(True))
    trusted = bounded_broadcast(trusted)  # so that texts stay where they are
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(trusted, "key", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for x, good in zip(batch["text"], batch["trusted"], strict=True):
                grams = np.bincount(ngram_buckets(x or "", SIZES, BITS), minlength=1 << BITS)
                sums[0] += grams
                if good is True:
                    sums[1] += grams
        used = np.flatnonzero(sums[0])
        yield pd.DataFrame({"bucket": used, "corpus": sums[0][used], "trusted": sums[1][used]})

    counts = rows.select("text", "trusted").mapInPandas(count, "bucket long, corpus long, trusted long").groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).toPandas().to_numpy("int64")
    sums = np.ones((2, 1 << BITS))  # one of each is added, so that every bucket has a share
    sums[:, counts[:, 0]] += counts[:, 1:].T
    corpus = sums[0] / sums[0].sum()
    # trusted text starts from the corpus's own shares, so few trusted documents judge mildly
    good = (sums[1] - 1 + PRIOR * corpus) / (sums[1].sum() - len(corpus) + PRIOR)
    return TargetRatio(np.log(good / corpus).astype(np.float32))


def ratio_score(model: TargetRatio) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its score under ``model``."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in text], dtype="float64")

    return score
