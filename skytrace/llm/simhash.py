"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits agree on some blocks of bits; rows are brought together by
those blocks and then compared bit-sliced: bit k of 64 neighbours lies in one machine word, and
carry-save counters add up the differing bits of 64 pairs at a time. Words in which every pair
has passed the radius are given up early."""

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytrace.llm.groups import run_numbers, whole_groups
from skytrace.operators.components import connected_components
from skytrace.sources.tables import cut_lineage

#: Radius of the counters below: two bit planes and an overflow count to three.
RADIUS = 3
#: The bits are cut into this many blocks. Fingerprints at most RADIUS apart agree on at least
#: BLOCKS - RADIUS of them.
BLOCKS = 5
#: Rows of one block value that are compared in one go; larger groups are cut into tiles.
TILE = 16_384
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, repeats included: a bit is set if it is in over
    half of the shingles' hashes. Words are runs of anything but ASCII white space, with A-Z
    in lower case; fewer words than ``shingle`` make one shingle, no word gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = [*map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))]
    n, ones = len(shingles), np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        part = shingles[i : i + 65_536]
        hashes = np.fromiter((xxh64_intdigest(s, seed) for s in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(shingle: int = 3, seed: int = 42) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its fingerprint as a signed long."""

    @F.pandas_udf("long")
    def hashed(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle, seed) for x in text], np.uint64).view(np.int64))

    return hashed


def bit_planes(values: np.ndarray) -> np.ndarray:
    """planes[k][w]: bit k of the 64 values of word w, one lane each (a multiple of 64)."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def near_pairs(values: np.ndarray, run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of the same ``run`` (ascending) whose values differ in at most RADIUS
    bits, in batches."""
    n = len(values)
    pad = -n % 64
    planes = bit_planes(np.concatenate([values, np.zeros(pad, np.uint64)]))
    end = np.searchsorted(run, run, "right")
    row = np.arange(n)
    lanes = np.arange(64, dtype=np.uint64)
    for ahead in range(n // 64 + 1):
        # each row against the word of 64 lanes that lies ``ahead`` words further on
        rows = row[(row // 64 + ahead) * 64 < end]
        if not len(rows):
            break
        for some in np.array_split(rows, len(rows) // 65_536 + 1):
            word = some // 64 + ahead
            first, last = np.maximum(some + 1 - word * 64, 0), np.minimum(end[some] - word * 64, 64)
            over = ~np.where(first < last, (ALL >> (64 - np.maximum(last - first, 1)).astype(np.uint64)) << np.minimum(first, 63).astype(np.uint64), np.uint64(0))
            ones, twos = np.zeros_like(over), np.zeros_like(over)
            own = values[some]
            for k in range(64):
                if k % 8 == 0 and len(over):
                    live = over != ALL
                    if not live.all():
                        some, word, over, ones, twos, own = (x[live] for x in (some, word, over, ones, twos, own))
                differs = planes[k][word] ^ (np.uint64(0) - ((own >> np.uint64(k)) & np.uint64(1)))
                carry = ones & differs
                ones ^= differs
                over |= twos & carry
                twos ^= carry
            hit, lane = np.nonzero((~over[:, None] >> lanes) & np.uint64(1))
            if len(hit):
                yield some[hit], word[hit] * 64 + lane


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if (up == parent).all():
            return parent
        parent = up


def local_components(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index reachable from each of 0 .. n - 1."""
    parent = np.arange(n)
    for a, b in pairs:
        while len(a):
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(parent, b, a)
            parent = _roots(parent)
    return parent


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect what is near in each group of rows with equal key and tile. Rows come
    sorted by group; at most a batch and one group are held."""
    for rows in whole_groups(batches, ["key", "tile"]):
        values = rows["fingerprint"].to_numpy()
        root = local_components(len(rows), near_pairs(values.view(np.uint64), run_numbers(rows, ["key", "tile"])))
        linked = np.flatnonzero(root != np.arange(len(rows)))
        yield pd.DataFrame({"a": values[linked], "b": values[root[linked]]})


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fingerprint``) that connect all
    that differ in at most RADIUS bits, without listing every pair of a group."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    keys = []
    for number, blocks in enumerate(combinations(range(BLOCKS), BLOCKS - RADIUS)):
        mask = sum(((1 << edges[b + 1]) - 1) ^ ((1 << edges[b]) - 1) for b in blocks)
        mask -= (mask >> 63) << 64  # as a signed long
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    rows = values.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    # groups over TILE rows: rows are dealt to parts, and each pair of parts meets in one tile
    large = rows.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part))
    rows = rows.join(large, "key", "left").select("key", "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(tiles)).alias("tile"))
    return rows.repartition("key", "tile").sortWithinPartitions("key", "tile").mapInPandas(_links, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every document: fingerprints at most RADIUS bits
    apart are linked, and component_id is the smallest key reachable over links.

    Equal fingerprints are one node, so large groups of copies cost nothing more. Texts without
    words have fingerprint 0 and are linked like any other. Repeated rows stay; null keys are
    never a component's id unless all its keys are null."""
    spark = docs.sparkSession
    rows = cut_lineage(spark, docs.select(F.col(key).alias("doc_id"), simhash(shingle)(text).alias("fingerprint")), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    groups = connected_components(fingerprint_links(nodes)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lows = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = nodes.select("fingerprint", "component").join(lows, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("doc_id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
