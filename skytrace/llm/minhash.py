"""Near-duplicate documents by the Jaccard similarity of their word-shingle sets.

Signatures come from circulant MinHash. One permutation scatters the shingles over a ring of
2**32 places; a second one ranks the places, and shifting it around the ring by one place gives
the next signature coordinate. Two permutations thus do the work of hundreds. Bands of
coordinates bring likely pairs together, and every link is confirmed on the full sets.

Groups of any size stay linear. Equal sets are one node. The other members of a band's bucket are
first checked against one of them. What that leaves apart is compared in bounded tiles, and only
between different components."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from skytrace.llm.groups import run_numbers, whole_groups
from skytrace.llm.simhash import local_components
from skytrace.operators.components import connected_components
from skytrace.operators.enrich import bounded_broadcast
from skytrace.sources.tables import cut_lineage

#: Coordinates of a band and number of bands: a pair of similarity 0.8 shares no band once in
#: eight million times.
ROWS, BANDS = 5, 40
COORDINATES = ROWS * BANDS
#: Bands that bring large groups together before all bands are compared.
FIRST_BANDS = 4
#: Signatures of one bucket that are compared in one go, on each side; of full sets a quarter.
TILE = 1024
#: Pairs whose signatures are compared at a time.
PAIRS = 65_536
#: Shingles whose places are ranked in one go, so that they stay in the processor's cache.
CHUNK = 32_768
_WORD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text. Words are runs of anything
    but ASCII white space, with A-Z in lower case; fewer words than ``shingle`` are one shingle
    together, and no word gives an empty set."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < shingle:
        return np.array([xxh64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    left = len(words) - shingle + 1
    code = hashes[:left].copy()
    for i in range(1, shingle):
        code = (code ^ (code >> np.uint64(29))) * _WORD + hashes[i : i + left]
    return np.unique(code)


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES bytes for each set; none may be empty. Two sets agree in a
    coordinate about as often as their similarity says."""
    out = np.empty((len(sets), COORDINATES), np.uint8)
    sizes = np.array([len(s) for s in sets], np.int64)
    chunk = np.cumsum(sizes) // CHUNK
    for some in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(chunk)) + 1) if len(sets) else []:
        places = np.concatenate([sets[i] for i in some])
        places = _permute((places >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
        starts = np.cumsum(sizes[some]) - sizes[some]
        for shift in range(COORDINATES):
            ranks = _permute(places + np.uint32(shift), 0x85EBCA6B, 0xC2B2AE35)
            out[some, shift] = np.minimum.reduceat(ranks, starts)  # its last byte
    return out


def sketch(shingle: int = 2) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the size of its shingle set, a 128-bit name that
    equal sets share, and the signature (null for an empty set)."""

    @F.pandas_udf("n_shingles long, node binary, signature binary")
    def sketched(text: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(x, shingle) for x in text]
        full = [i for i, s in enumerate(sets) if len(s)]
        made = dict(zip(full, map(bytes, signatures([sets[i] for i in full])), strict=True))
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "node": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], "signature": [made.get(i) for i in range(len(sets))]})

    return sketched


def full_sets(shingle: int = 2) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its shingle set and the set's name."""

    @F.pandas_udf("node binary, shingles array<long>")
    def listed(text: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(x, shingle) for x in text]
        return pd.DataFrame({"node": [xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    return listed


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = pairs.select("a", "b").join(b, "b").join(a, "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b").distinct()


def _alike(rows: pd.DataFrame, component: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows from both sides of a tile that are of different components and may be similar
    enough by their sizes and signatures, and in how many coordinates they agree, in batches."""
    share = percent / 100
    least = COORDINATES * share - 5 * (COORDINATES * share * (1 - share)) ** 0.5
    tile, side, size = run_numbers(rows, ["bucket", "tile"]), rows["side"].to_numpy(), rows["n_shingles"].to_numpy()
    coordinates = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, COORDINATES)
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    start = np.searchsorted(tile[right], tile[left])
    count = np.searchsorted(tile[right], tile[left], "right") - start
    for some in np.split(np.arange(len(left)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS)) + 1):
        n = count[some]
        i = np.repeat(left[some], n)
        j = right[np.repeat(start[some] - np.cumsum(n) + n, n) + np.arange(len(i))]
        able = (component[i] != component[j]) & (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j]))
        i, j = i[able], j[able]
        agree = (coordinates[i] == coordinates[j]).sum(axis=1)
        near = agree >= least
        yield i[near], j[near], agree[near]


def _likely_links(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links between the components of a tile that have members with signatures alike enough, one
    a component at most. A component is named by one of its nodes."""

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["bucket", "tile"]):
            component, names = pd.factorize(rows["component"])
            root = local_components(len(names), ((component[i], component[j]) for i, j, _ in _alike(rows, component, percent)))
            linked = np.flatnonzero(root != np.arange(len(names)))
            yield pd.DataFrame({"a": names[root[linked]], "b": names[linked]})

    return connect


def _sure_links(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links between components in a tile, confirmed on the full sets. The likeliest pairs come
    first, and once two components are linked their other pairs need no look."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["bucket", "tile"]):
            component, sets, links = pd.factorize(rows["component"])[0], rows["shingles"].to_numpy(), []
            for i, j, agree in _alike(rows, component.copy(), percent):
                order = np.argsort(-agree, kind="stable")
                i, j, at = i[order], j[order], 0
                while at < len(i):
                    a, b = i[at], j[at]
                    at += 1
                    if component[a] == component[b]:
                        continue
                    common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                        links.append((a, b))
                        component[component == component[b]] = component[a]
                        open_ = component[i[at:]] != component[j[at:]]
                        i, j, at = i[at:][open_], j[at:][open_], 0
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pd.DataFrame({"a": rows["node"].to_numpy()[a], "b": rows["node"].to_numpy()[b]})

    return confirm


def _open_tiles(members: DataFrame, components: DataFrame, size: int, once: bool = False) -> DataFrame:
    """Members (bucket, node) of buckets that hold several components, dealt to tiles of about
    ``size`` rows a side in which every two of different components meet.

    The bucket's largest component is met by the others only, so a bucket with one large and some
    small ones costs no more than its size. With ``once`` each member meets those of one tile only,
    other ones in each bucket, so that any bucket costs no more than its size."""
    named = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = named.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = counts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("kinds")).where("kinds > 1")
    buckets = buckets.select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / size).cast("int").alias("mains"), F.ceil((F.col("n") - F.col("main.n")) / size).cast("int").alias("rests"))
    rows = named.join(buckets, "bucket")
    hashed = F.xxhash64("node")
    own = F.pmod(hashed, F.when(F.col("component") == F.col("main"), F.col("mains")).otherwise(F.col("rests"))).cast("int")
    mains, rests = F.sequence(F.lit(0), F.col("mains") - 1), F.sequence(F.lit(0), F.col("rests") - 1)
    place = lambda kind, i, j, side: F.struct(F.concat_ws("-", F.lit(kind), i, j).alias("tile"), F.lit(side).alias("side"))
    of_main = F.transform(rests, lambda j: place("m", own, j, 0))
    of_rest = F.concat(
        F.transform(mains, lambda i: place("m", i, own, 1)),
        F.transform(F.filter(rests, lambda j: j >= own), lambda j: place("r", own, j, 0)),
        F.transform(F.filter(rests, lambda j: j <= own), lambda j: place("r", j, own, 1)),
    )
    places = F.when(F.col("component") == F.col("main"), of_main).otherwise(of_rest)
    if once:
        own = F.pmod(F.xxhash64("bucket", "node"), F.col("mains") + F.col("rests") - 1).cast("int")
        places = F.array(*[place("o", own, own, side) for side in (0, 1)])
    rows = rows.withColumn("at", F.explode(places))
    return rows.select("bucket", "at.*", "node", "component")


def set_links(docs: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes (node, low, n_shingles, signature) that connect all whose sets are
    similar enough. ``docs`` (doc_id, text) holds each node's text under the key ``low``."""
    spark = docs.sparkSession
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * ROWS + 1, ROWS)) for i in range(BANDS)])
    buckets = nodes.select("node", F.posexplode(bands).alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = cut_lineage(spark, buckets.join(shared, "bucket"), "buckets")
    compared = members.select("node").distinct().join(nodes, "node")
    ids = bounded_broadcast(compared.select("low").distinct())
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("low"))).select(full_sets(shingle)("text").alias("s")).select("s.*")
    sets = cut_lineage(spark, texts, "shingle-sets")
    # each node against the member that most of its buckets begin with
    stars = members.where("first <> node").groupBy("node", "first").agg(F.count("*").alias("n"))
    stars = stars.groupBy("node").agg(F.max(F.struct("n", "first")).alias("best")).select(F.col("best.first").alias("a"), F.col("node").alias("b"))
    links = cut_lineage(spark, confirmed(stars, sets, percent), "links")

    def compare(members: DataFrame, components: DataFrame, size: int, data: DataFrame, how: Callable, once: bool = False) -> DataFrame:
        tiles = _open_tiles(members, components, size, once).join(data, "node").repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "side")
        return cut_lineage(spark, tiles.mapInPandas(how(percent), "a binary, b binary"), "links")

    # what is still apart: signatures tell which components may belong together, and only there the
    # full sets are compared. A few bands first make one family of most of a large group, so that
    # the other bands need not find the same links again
    components = cut_lineage(spark, connected_components(links), "components")
    signed = nodes.select("node", "n_shingles", "signature")
    families, likely = components, links
    for some, once in ((members.where(F.col("band") < FIRST_BANDS), True), (members, False)):
        likely = likely.unionByName(compare(some.select("bucket", "node"), families, TILE, signed, _likely_links, once))
        families = cut_lineage(spark, connected_components(likely), "families")
    families = families.withColumnRenamed("component", "bucket")
    return links.unionByName(compare(families, components, TILE // 4, signed.join(sets, "node"), _sure_links))


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 2, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every document. Documents are linked if their sets of
    word shingles have at least ``percent`` percent of their union in common; component_id is the
    smallest key reachable over links.

    Texts without words (null and empty ones too) have an empty set and are linked with nothing.
    Repeated rows stay. Null keys are never a component's id unless all its keys are null."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    rows = cut_lineage(spark, docs.select("doc_id", sketch(shingle)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    nodes = cut_lineage(spark, nodes, "distinct-sets")
    components = connected_components(set_links(docs, nodes, shingle, percent))
    named = nodes.select("node", "low").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lows = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lows, "component").select("node", "component_id")
    found = rows.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    return found.select(F.col("doc_id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
