"""Packing documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces of at most one sequence. Packing looks only at the
histogram of piece lengths: the longest go first, each into the shortest packs with room, and
whole groups of equal packs are updated at once. The resulting patterns are then joined back to
the pieces by each piece's rank among those of its length."""

import heapq
import struct
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm.tokens import PretokenCache
from skytrace.sources.tables import cut_lineage

PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


@lru_cache(1)
def _words(tokenizer_json: str) -> PretokenCache:
    return PretokenCache(Tokenizer.from_str(tokenizer_json), str.split, PRETOKENS, lambda ids: struct.pack(f"<{len(ids)}I", *ids), b"".join)


def _ids(words: PretokenCache, text: str | None, end_id: int) -> bytes:
    """Little-endian unsigned 32-bit token ids of a text, and ``end_id``."""
    lower = (text or "").lower()
    if words.is_plain(lower):
        ids = b"".join(words.of(lower))
    else:
        ids = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    return ids + end_id.to_bytes(4, "little")


def token_pieces(tokenizer_json: str, sequence: int = 4096, end_id: int = 2, keep_ids: bool = False) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the pieces of each document, in order, as an
    array of (length, ids_crc32, ids): token ids with ``end_id`` at the end, cut every
    ``sequence`` tokens. ``ids`` is null unless ``keep_ids``. Null counts as empty, so every
    document has at least its end token."""

    @F.pandas_udf("array<struct<length: long, ids_crc32: long, ids: array<int>>>")
    def pieces(text: pd.Series) -> pd.Series:
        words = _words(tokenizer_json)
        out = []
        for x in text:
            ids = _ids(words, x, end_id)
            cut = [ids[i : i + 4 * sequence] for i in range(0, len(ids), 4 * sequence)]
            out.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p), "ids": np.frombuffer(p, "<i4").tolist() if keep_ids else None} for p in cut])
        return pd.Series(out)

    return pieces


def shortest_pack_first(histogram: dict[int, int], sequence: int) -> pd.DataFrame:
    """Pack ``histogram[length]`` pieces of each length into sequences.

    Returns runs of pieces: the ``n`` pieces of ``length`` whose ranks start at ``rank`` go to
    the sequences from ``sequence_id`` on, one each, at ``offset``. Pieces of one length share
    sequences too, so a frequent length fills them. The number of runs depends on how many
    different lengths there are, not on how many pieces."""
    packs = []  # heap of (tokens in each, tie-break, number of equal packs, their items)
    made = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if packs and packs[0][0] + length <= sequence:
                filled, _, n, items = heapq.heappop(packs)
            else:
                filled, n, items = 0, -(-left // (sequence // length)), ()
            take = min(n, left)
            if take < n:
                heapq.heappush(packs, (filled, made := made + 1, n - take, tuple((size, start + take, at) for size, start, at in items)))
            heapq.heappush(packs, (filled + length, made := made + 1, take, (*items, (length, rank, filled))))
            left, rank = left - take, rank + take
    runs, sequence_id = [], 0
    for _, _, n, items in sorted(packs, key=lambda p: p[1]):
        runs += [(length, rank, n, sequence_id, offset) for length, rank, offset in items]
        sequence_id += n
    return pd.DataFrame(runs, columns=["length", "rank", "n", "sequence_id", "offset"])


def rank_within(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``rank``, 0, 1, 2 ... among the rows of each ``key``. Rows of a key are dealt to
    buckets that are counted first and numbered on their own, so a key that holds most rows
    isn't sorted in one task."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(key, "_bucket").agg(F.count("*").alias("_n")).select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return df.join(starts, [key, "_bucket"]).withColumn("rank", F.col("_start") + F.row_number().over(inside) - 1).drop("_bucket", "_start")


def pack(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", sequence: int = 4096, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``sequence`` tokens.

    One row per piece: key, start (tokens of its document before it), length, ids_crc32,
    doc_tokens, sequence_id, offset (in the sequence, gapless from 0), and ids if
    ``keep_ids``. Repeated rows are packed as often as they occur; an empty table gives an
    empty result."""
    spark = docs.sparkSession
    # every document has a piece; a plain explode would have the optimizer look for empty arrays first,
    # which means tokenizing twice
    pieces = (
        docs.select(F.col(key).alias("doc_id"), token_pieces(tokenizer_json, sequence, end_id, keep_ids)(text).alias("p"))
        .select("doc_id", F.aggregate("p", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("doc_tokens"), F.posexplode_outer("p").alias("i", "p"))
        .select("doc_id", (F.col("i") * F.lit(sequence).cast("long")).alias("start"), "p.length", "p.ids_crc32", "doc_tokens", *["p.ids"] * keep_ids)
    )
    pieces = cut_lineage(spark, pieces, "pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``sequence`` rows
    runs = shortest_pack_first(histogram, sequence).sort_values(["length", "rank"])
    first = (runs["length"].to_numpy("int64") << 48) + runs["rank"].to_numpy("int64")
    start, ids, offsets = (runs[c].to_numpy("int64") for c in ("rank", "sequence_id", "offset"))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, (length.to_numpy("int64") << 48) + rank.to_numpy("int64"), "right") - 1
        return pd.DataFrame({"sequence_id": ids[run] + rank.to_numpy("int64") - start[run], "offset": offsets[run]})

    ranked = rank_within(pieces, "length", ["doc_id", "start", "ids_crc32"])
    return ranked.withColumn("place", place("length", "rank")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", *["ids"] * keep_ids).withColumnRenamed("doc_id", key)
