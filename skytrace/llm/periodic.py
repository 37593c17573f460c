"""Periodic runs: stretches of a text that repeat the same few words over and over.

Periods are searched octave by octave. For each octave a document is cut into overlapping tiles
whose size follows the period, so short and long periods cost the same. Each tile is solved on its
own: two Z-functions at its boundary word tell, for every period of the octave, how far the words
on both sides go on repeating. The pieces found are then brought together by document and period
and stitched into whole runs. Tiles without a recurring phrase are left out from the start, so most
texts cost little more than reading them."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.sources.tables import cut_lineage

#: A run repeats at least this often, and has at least this many words.
LEAST_REPEATS, LEAST_WORDS = 3, 24
#: Words that must recur at a tile's boundary; the periods of the first octave. Every run holds
#: two stretches of so many equal words, a period apart: LEAST_WORDS - FIRST >= 2 * FIRST.
FIRST = 8
#: Up to so many runs are sent to the texts; beyond, texts and runs are brought together by key.
FEW_RUNS = 500_000
_MULTIPLIER = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def z_function(s: list[int]) -> list[int]:
    """How many elements each suffix of ``s`` has in common with its start."""
    n = len(s)
    z = [n] + [0] * (n - 1) if n else []
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _boundaries(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each octave its shortest and longest period, and the multiples of the tile size at
    which FIRST words begin that recur at a distance of the octave. Only there can a run be."""
    left = len(words) - FIRST + 1
    if left <= FIRST:
        return
    code, span = words.astype(np.uint64) + np.uint64(1), 1
    while span < FIRST:  # hashes of 2, 4, 8 words in a row
        code = (code[:-span] ^ (code[:-span] >> np.uint64(31))) * np.uint64(_MULTIPLIER) + code[span:]
        span *= 2
    rank = np.unique(code, return_inverse=True)[1].astype(np.int64)
    if rank.max() == left - 1:
        return
    places = np.sort(rank * left + np.arange(left))
    low, high = 1, FIRST
    while low * LEAST_REPEATS <= len(words):
        at = np.arange(0, left, max(FIRST, high // 2))
        ahead = np.searchsorted(places, rank[at] * left + np.minimum(at + low, left))
        recurs = places[np.minimum(ahead, left - 1)]
        yield low, high, at[(ahead < left) & (recurs <= rank[at] * left + np.minimum(at + high, left - 1)) & (recurs > rank[at] * left + at)]
        low, high = high + 1, 2 * high


def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The tiles of documents (doc_id, text) that may hold a part of a run: (doc_id, low, high,
    start, boundary, words), the words as numbers."""
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            numbers: dict[bytes, int] = {}
            words = np.array([numbers.setdefault(w, len(numbers)) for w in words_of(text)], np.int32)
            for low, high, boundaries in _boundaries(words):
                step = max(FIRST, high // 2)
                for some in np.array_split(boundaries, len(boundaries) * step // 100_000 + 1):
                    if len(some):
                        start = np.maximum(some - step, 0)
                        # FIRST words more, so that a run's last words are seen from the last boundary before them
                        parts = [words[a : b + step + FIRST + high] for a, b in zip(start, some, strict=True)]
                        yield pd.DataFrame({"doc_id": doc_id, "low": np.int32(low), "high": np.int32(high), "start": start, "boundary": some - start, "words": parts})


def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of runs in each tile: (doc_id, period, first, last, begins, ends), where each word from
    first to before last is equal to the one a period further on. A piece begins or ends the run
    unless the tile's edge cuts it off there."""
    for batch in batches:
        found = []
        for doc_id, low, high, start, boundary, words in batch[["doc_id", "low", "high", "start", "boundary", "words"]].itertuples(index=False):
            words = words.tolist()
            step = max(FIRST, high // 2)
            ahead = z_function(words[boundary:])
            # a run through a tile that as a whole has a shorter period has that period too; what other
            # tiles find of its multiples ends at this tile's edge and is dropped in the end
            shortest = next((p for p in range(1, min(step, len(ahead) - 1) + 1) if ahead[p] == len(ahead) - p and words[p:] == words[:-p]), high)
            if shortest < low:
                continue
            before = words[:boundary][::-1]
            back = z_function([*before, -1, *words[: boundary + high][::-1]])
            for period in range(low, min(shortest, high, len(ahead) - 1) + 1):
                if ahead[period] >= FIRST:
                    # words before the boundary and before boundary + period, read backwards
                    at = len(back) - boundary - period
                    first = boundary - (min(back[at], boundary) if boundary else 0)
                    last = boundary + min(ahead[period], step + FIRST)
                    found.append((doc_id, period, start + first, start + last, first > 0 or start == 0, last < boundary + step + FIRST))
        if found:
            yield pd.DataFrame(found, columns=["doc_id", "period", "first", "last", "begins", "ends"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, length, period) of every run: a stretch of words, as long as it can be, in which
    words a period apart are equal, repeated LEAST_REPEATS times and of LEAST_WORDS words at
    least. The period is the smallest that the stretch has; start counts words from 0.

    Keys must be unique and not null: rows of equal key would be taken for parts of one text.
    Null and empty texts have no runs."""
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    pieces = docs.mapInPandas(lambda batches: solve(tiles(batches)), f"doc_id {kind}, period long, first long, last long, begins boolean, ends boolean")
    order = Window.partitionBy("doc_id", "period").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    start, last = F.min("first"), F.max("last")
    whole = (F.min(F.when(F.col("begins"), F.col("first"))) == start) & (F.max(F.when(F.col("ends"), F.col("last"))) == last)
    runs = pieces.groupBy("doc_id", "period", "run").agg(start.alias("start"), (last + F.col("period") - start).alias("length"), whole.alias("whole"))
    runs = runs.where(F.col("whole") & (F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_REPEATS * F.col("period")))
    # a stretch has the multiples of its period too
    runs = runs.groupBy("doc_id", "start", "length").agg(F.min("period").alias("period"))
    return runs.select(F.col("doc_id").alias(key), "start", "length", "period")


def with_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their runs in a column ``runs``: an array by start, then period; null for
    none. Texts stay where they are as long as there are few enough runs to send to them."""
    runs = cut_lineage(docs.sparkSession, periodic_runs(docs, key, text), "runs")
    arrays = runs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    return docs.join(F.broadcast(arrays) if runs.count() <= FEW_RUNS else arrays, key, "left")


def collapsed(text: Column | str, runs: Column | str) -> Column:
    """The text's words, joined by one space, without those that a run only repeats: of each run,
    an array element with start, length and period, the first period stays. Null runs count as
    none, a null text as empty."""

    @F.pandas_udf("string")
    def kept(text: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for x, found in zip(text, runs, strict=True):
            words = words_of(x)
            if found is not None and len(found):
                change = np.zeros(len(words) + 1, np.int64)
                for run in found:
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pd.Series(out, dtype=object)

    return kept(text, runs)
