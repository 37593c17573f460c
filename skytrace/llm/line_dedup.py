"""Removing lines that nearly repeat an earlier line anywhere in the corpus.

Two lines match if the Jaccard similarity of their word sets reaches a threshold. An exact
set-similarity join finds the pairs: each line's words are ordered by rarity, and lines can only
match if they share one of their first few words (prefix filter), have similar sizes (length
filter) and can still share enough words after it (positional filter). What passes is verified
on the whole word sets."""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.groups import run_numbers, whole_groups
from skytrace.operators.enrich import bounded_broadcast
from skytrace.sources.tables import cut_lineage

#: Word frequencies are counted in 2**BITS hash buckets. They only order the words, so buckets
#: that words share cost a little speed and no match.
BITS = 18
#: Bytes of text handled at once; longer texts are cut at line ends.
CHUNK = 1 << 17
#: Postings of one word that are compared in one go; those of more frequent words are dealt to tiles.
TILE = 4096
#: How many partners per word and tile are tried at first for a line that is still open.
TRIES = 8
#: Pairs of postings held at once.
PAIRS = 1 << 16
#: Texts whose words are held at once.
TEXTS = 1000
#: Up to so many documents are asked for lines without moving all texts.
FEW = 500_000
IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
BYTE_CODES = np.random.default_rng(11).integers(1 << 64, size=256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR ** i for i below ``size``, and their inverses, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, f, np.uint64)]) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def _word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each word in bytes that end with white space. The hash is a
    polynomial in FACTOR, so running sums give it for all words at once."""
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True))
    start, end = edges[::2], edges[1::2]
    power, inverse = _powers(1 << len(data).bit_length())
    terms = BYTE_CODES[data] * power[: len(data)]
    sums = np.cumsum(terms) - terms
    code = (sums[end] - sums[start]) * inverse[start]
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return start, code ^ (code >> np.uint64(29))


def _parts(texts: pd.Series) -> Iterator[tuple[int, int, bytes]]:
    """Text index, number of the first line, and bytes of texts and of parts of long ones."""
    for k, text in enumerate(texts):
        data, start, number = (text or "").encode("utf-8", "surrogatepass"), 0, 0
        while len(data) - start > CHUNK and (end := data.find(b"\n", start + CHUNK)) >= 0:
            yield k, number, data[start:end]
            number += data.count(b"\n", start, end) + 1
            start = end + 1
        yield k, number, data[start:]


def _words_by_line(texts: pd.Series, least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of texts: text and line number of each line with enough words, how many words
    it has, and the hashes of all these words, line by line."""
    held, size = [], 0
    for part in chain(_parts(texts), [None]):
        if part:
            held.append(part)
            size += len(part[2]) + 1
        if held and (part is None or size >= CHUNK):
            data = np.frombuffer(b"\n".join([x for *_, x in held]) + b"\n", np.uint8)
            start, code = _word_codes(data)
            ends = np.flatnonzero(data == 10)
            words = np.diff(np.searchsorted(start, ends), prepend=0)
            lines = np.diff(np.searchsorted(ends, np.cumsum([len(x) + 1 for *_, x in held])), prepend=0)
            number = np.arange(len(ends)) - np.repeat(np.cumsum(lines) - lines - [n for _, n, _ in held], lines)
            enough = words >= least_words
            yield np.repeat([k for k, *_ in held], lines)[enough], number[enough], words[enough], code[np.repeat(enough, words)]
            held, size = [], 0


def _bucket(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(64 - BITS)).astype(np.int64)


def word_frequencies(docs: DataFrame, text: str = "text", least_words: int = 1) -> np.ndarray:
    """How often each bucket's words occur in the corpus, all lines counted."""
    slices = 64

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for *_, code in _words_by_line(batch["text"], least_words):
                sums += np.bincount(_bucket(code), minlength=1 << BITS)
        yield pd.DataFrame({"slice": range(slices), "counts": [*sums.reshape(slices, -1)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "counts": [np.sum(np.stack(rows["counts"].tolist()), 0)]})

    schema = "slice int, counts array<long>"
    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, schema).groupBy("slice").applyInPandas(add, schema).toPandas()
    return np.concatenate([np.zeros(0, np.int64), *rows.sort_values("slice")["counts"]]) if len(rows) else np.zeros(1 << BITS, np.int64)


def _rare_first(line: np.ndarray, code: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines and hashes of the distinct words of each line, rarest first. ``rank`` has the place
    of each bucket, by frequency."""
    top = max(int(line.max(initial=0)).bit_length(), 1)
    key = line.astype(np.uint64) << np.uint64(64 - top) | rank[_bucket(code)] << np.uint64(64 - top - BITS) | (code << np.uint64(BITS)) >> np.uint64(top + BITS)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    if (same & (code[order][1:] != code[order][:-1])).any():  # different words with equal keys
        order = np.lexsort((code, rank[_bucket(code)], line))
        same = (line[order][1:] == line[order][:-1]) & (code[order][1:] == code[order][:-1])
    order = order[np.r_[True, ~same][: len(order)]]
    return line[order], code[order]


def _sketches(code: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """128 bits for each set of words: every word flips one of them."""
    flipped = np.uint64(1) << (code & np.uint64(63))
    upper = (code & np.uint64(64)) != 0
    return {name: np.bitwise_xor.reduceat(np.where(upper == half, flipped, np.uint64(0)), start).view(np.int64) for name, half in (("low_bits", False), ("high_bits", True))}


def _apart(rows: pd.DataFrame) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two index arrays that gives how many bits differ; so many words do at least."""
    low, high = (rows[c].to_numpy().view(np.uint64) for c in ("low_bits", "high_bits"))
    return lambda i, j: np.bitwise_count(low[i] ^ low[j]).astype(np.int64) + np.bitwise_count(high[i] ^ high[j])


def _required(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Words that two lines of ``sizes`` words in all must share."""
    return np.ceil(threshold / (1 + threshold) * sizes - 1e-9)


def _likeliest(threshold: float):
    """Pairs (late, early) of sets that share a prefix word and pass the filters, from postings
    sorted by word and tile. Sets are named by their first line. Of each late set, the
    partner per word whose bits differ least is given, and whether there are ``more``."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["word", "tile"]):
            group = run_numbers(rows, ["word", "tile"])
            by_size = np.argsort(group << 32 | rows["size"].to_numpy("int64"))
            rows, group = rows.iloc[by_size], group[by_size]
            doc, number, size = rows["doc_id"].to_numpy(), rows["line"].to_numpy(), rows["size"].to_numpy("int64")
            left, bits_apart = size - rows["place"].to_numpy("int64"), _apart(rows)
            order = np.lexsort((number, doc))
            rank = np.empty(len(rows), np.int64)
            rank[order] = np.arange(len(rows))
            none = 128 * len(rows) + 128
            best, met = np.full(len(rows), none), np.zeros(len(rows), np.int64)
            i, ahead = np.arange(len(rows)), 1
            while True:
                i = i[i + ahead < len(rows)]
                j = i + ahead
                meet = (group[i] == group[j]) & (size[i] >= threshold * size[j] - 1e-9)
                i, j = i[meet], j[meet]
                if not len(i):
                    break
                need = _required(size[i] + size[j], threshold)
                apart = bits_apart(i, j)
                fits = (np.minimum(left[i], left[j]) >= need) & (apart <= size[i] + size[j] - 2 * need)
                for late, early in ((i[fits], j[fits]), (j[fits], i[fits])):
                    right = (rank[early] < rank[late]) & ((doc[early] != doc[late]) | (number[early] != number[late]))
                    late, early = late[right], early[right]
                    met[late] += 1
                    best[late] = np.minimum(best[late], apart[fits][right] * len(rows) + rank[early])
                ahead += 1
            late = np.flatnonzero(best < none)
            early = order[best[late] % len(rows)]
            yield pd.DataFrame({"late_doc": doc[late], "late_line": number[late], "early_doc": doc[early], "early_line": number[early], "more": met[late] > 1})

    return pairs


def _next_likeliest(threshold: float, tries: int):
    """Like ``_likeliest``, but only for the postings that are ``asked`` about, which come last in
    each (word, band, tile): their next ``tries`` partners after (after_apart, after_doc,
    after_line), in order of differing bits. ``more`` marks the last one if others follow it."""
    keys = ["word", "band", "tile"]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            doc, number, size = (rows[c].to_numpy("int64") for c in ("doc_id", "line", "size"))
            after, after_doc, after_line = (rows[c].to_numpy("int64") for c in ("after_apart", "after_doc", "after_line"))
            left, bits_apart, group = size - rows["place"].to_numpy("int64"), _apart(rows), run_numbers(rows, keys)
            asked = rows["asked"].to_numpy(bool)
            late, early = np.flatnonzero(asked), np.flatnonzero(~asked)
            first = np.searchsorted(group[early], group[late])
            many = np.searchsorted(group[early], group[late], "right") - first
            for some in np.split(np.arange(len(late)), np.flatnonzero(np.diff(np.cumsum(many) // PAIRS)) + 1):
                n = many[some]
                i, j = np.repeat(late[some], n), early[np.arange(n.sum()) + np.repeat(first[some] - np.cumsum(n) + n, n)]
                need = _required(size[i] + size[j], threshold)
                apart = bits_apart(i, j)
                fits = (np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j]) - 1e-9) & (np.minimum(left[i], left[j]) >= need)
                fits &= (apart <= size[i] + size[j] - 2 * need) & ((doc[j] < doc[i]) | (doc[j] == doc[i]) & (number[j] < number[i]))
                fits &= (apart > after[i]) | (apart == after[i]) & ((doc[j] > after_doc[i]) | (doc[j] == after_doc[i]) & (number[j] > after_line[i]))
                i, j, apart = i[fits], j[fits], apart[fits]
                order = np.lexsort((number[j], doc[j], apart, i))
                i, j, apart = i[order], j[order], apart[order]
                nth = np.arange(len(i)) - np.searchsorted(i, i)
                more = (nth == tries - 1) & (np.searchsorted(i, i, "right") > np.arange(len(i)) + 1)
                found = pd.DataFrame({"late_doc": doc[i], "late_line": number[i], "early_doc": doc[j], "early_line": number[j], "apart": apart, "more": more})
                yield found[nth < tries]

    return pairs


def _asked_lines(text: pd.Series, asked: pd.Series) -> pd.Series:
    """The lines of each text that are asked for by number."""
    out = []
    for x, numbers in zip(text, asked, strict=True):
        lines = x.split("\n")
        out.append([{"line": n, "text": lines[n]} for n in numbers if n < len(lines)])
    return pd.Series(out)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, least_words: int = 1) -> DataFrame:
    """(doc_id, line): the lines that match an earlier one, by doc_id and then line number
    (from 0).

    Lines without words stay, as do those of fewer than ``least_words`` words if that is set
    higher. Rows of null key are left alone; rows that share a key count as one document."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    rank = np.argsort(np.argsort(word_frequencies(texts, "text", least_words), kind="stable")).astype(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            ids = batch.column("doc_id").to_numpy()
            for of, number, words, code in _words_by_line(batch.column("text").to_pylist(), least_words):
                if not len(of):
                    continue
                line, code = _rare_first(np.repeat(np.arange(len(of)), words), code, rank)
                start = np.searchsorted(line, np.arange(len(of)))
                size = np.diff(np.r_[start, len(line)])
                name = np.add.reduceat((code ^ (code >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25), start)
                prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
                rare = (code >> np.uint64(8)).astype(np.uint32).view(np.int32)[np.arange(len(line)) - start[line] < prefix[line]]
                prefix = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(prefix)], pa.int32()), pa.array(rare))
                columns = {"words": name.view(np.int64), "doc_id": ids[of], "line": number.astype(np.int32), "size": size.astype(np.int32), **_sketches(code, start)}
                yield pa.RecordBatch.from_pydict({**{c: pa.array(v) for c, v in columns.items()}, "prefix": prefix})

    lines = cut_lineage(spark, texts.mapInArrow(sets, "words long, doc_id long, line int, size int, low_bits long, high_bits long, prefix array<int>"), "lines")
    # equal word sets are one from here on, known by their first line
    first = cut_lineage(spark, lines.groupBy("words").agg(F.min(F.struct("doc_id", "line", "size", "low_bits", "high_bits", "prefix")).alias("first")).select("words", "first.*"), "line-sets")

    def postings_of(sets: DataFrame) -> DataFrame:
        """A row for each prefix word of each set."""
        return sets.select(*(c for c in sets.columns if c not in ("words", "prefix")), F.posexplode("prefix").alias("place", "word"))

    postings = postings_of(first)
    late_key, early_key = ["late_doc", "late_line"], ["early_doc", "early_line"]

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs whose word sets do match."""
        asked = pairs.select(F.explode(F.array(*(F.struct(F.col(d).alias("doc_id"), F.col(n).alias("line")) for d, n in (late_key, early_key)))).alias("l")).select("l.*")
        asked = asked.groupBy("doc_id").agg(F.collect_set("line").alias("asked"))  # of one text each
        line_texts = F.pandas_udf(_asked_lines, "array<struct<line: int, text: string>>")
        # a plain explode would have the optimizer look for empty arrays first, by running the function twice
        words = texts.join(bounded_broadcast(asked, FEW), "doc_id").select("doc_id", F.explode_outer(line_texts("text", "asked")).alias("l"))
        words = words.select("doc_id", "l.line", F.array_distinct(F.transform(F.filter(F.split("l.text", "[ \t\r\x0b\f]+"), lambda w: w != ""), lambda w: F.xxhash64(w))).alias("words"))
        words = cut_lineage(spark, words, "line-words")
        late, early = (words.select(F.col("doc_id").alias(d), F.col("line").alias(n), F.col("words").alias(x)) for (d, n), x in ((late_key, "late"), (early_key, "early")))
        shared = F.size(F.array_intersect("late", "early"))
        return pairs.join(late, late_key).join(early, early_key).where(shared >= threshold * (F.size("late") + F.size("early") - shared) - 1e-9)

    # Of many partners the likeliest of each word are tried first, for frequent words those in the
    # same tile.
    large = postings.groupBy("word").agg(F.ceil(F.count("*") / TILE).alias("parts")).where("parts > 1")
    large = cut_lineage(spark, large, "frequent-words")
    part = F.xxhash64("doc_id", "line")
    tiled = postings.join(large, "word", "left").withColumn("tile", F.coalesce(F.pmod(part, "parts"), F.lit(0))).drop("parts")
    word_and_tile = F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(F.col("tile"))  # one whole number sorts much faster than two columns
    pairs = tiled.repartition("word", "tile").sortWithinPartitions(word_and_tile).mapInPandas(_likeliest(threshold), "late_doc long, late_line int, early_doc long, early_line int, more boolean")
    pairs = cut_lineage(spark, pairs.groupBy(*late_key, *early_key).agg(F.max("more").alias("more")), "line-pairs")
    late = cut_lineage(spark, alike(pairs).select(*late_key).distinct(), "late-lines")

    def next_pairs(still: DataFrame, tries: int) -> DataFrame:
        """The next partners of the open sets, among all postings of their words. Each open
        posting meets only the sizes that can still match from its place on."""
        def band(size: Column) -> Column:
            return F.floor(16 * F.log(size)).cast("int")

        size, rest = F.col("size"), F.col("size") - F.col("place")
        least = F.ceil(threshold * size - 1e-9)
        most = F.least(F.floor(size / threshold + 1e-9), F.floor(rest * ((1 + threshold) / threshold) - size + 1e-6))
        asked = postings_of(first.join(still, ["doc_id", "line"])).where(most >= least).withColumn("band", F.explode(F.sequence(band(least), band(most))))
        asked = cut_lineage(spark, asked, "open-postings")
        early = postings.withColumn("band", band(size)).join(asked.select("word", "band").distinct(), ["word", "band"], "left_semi")
        # only frequent words can fill several tiles: each part of the open postings meets each part of the others
        parts = [x.join(large, "word", "left_semi").groupBy("word", "band").agg(F.ceil(F.count("*") / TILE).alias(n)) for x, n in ((asked, "lates"), (early, "earlies"))]
        parts = cut_lineage(spark, parts[0].join(parts[1], ["word", "band"]).where("lates > 1 or earlies > 1"), "tiles")
        lates, earlies = F.coalesce("lates", F.lit(1)), F.coalesce("earlies", F.lit(1))
        asked = asked.join(parts, ["word", "band"], "left").withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), earlies - 1), lambda k: k * lates + F.pmod(part, lates))))
        early = early.join(parts, ["word", "band"], "left").withColumn("tile", F.explode(F.transform(F.sequence(F.lit(0), lates - 1), lambda k: F.pmod(part, earlies) * lates + k)))
        early = early.select("*", *(F.lit(0).alias(c) for c in ("after_apart", "after_doc", "after_line")))
        rows = asked.withColumn("asked", F.lit(True)).unionByName(early.withColumn("asked", F.lit(False))).drop("lates", "earlies")
        rows = rows.repartition("word", "band", "tile").sortWithinPartitions("word", "band", "tile", "asked")
        return rows.mapInPandas(_next_likeliest(threshold, tries), "late_doc long, late_line int, early_doc long, early_line int, apart int, more boolean")

    # Sets that match none of them go on to their next partners, until one matches or none is left.
    still = pairs.where("more").select(F.col("late_doc").alias("doc_id"), F.col("late_line").alias("line"))
    still = still.union(postings.join(large, "word", "left_semi").select("doc_id", "line")).distinct()
    still = still.select("*", F.lit(-1).alias("after_apart"), F.lit(0).cast("long").alias("after_doc"), F.lit(0).alias("after_line"))
    found, tries = late, TRIES
    while True:
        still = cut_lineage(spark, still.join(found.toDF("doc_id", "line"), ["doc_id", "line"], "left_anti"), "open-lines")
        if still.isEmpty():
            break
        pairs = cut_lineage(spark, next_pairs(still, tries), "line-pairs")
        found = cut_lineage(spark, alike(pairs.select(*late_key, *early_key).distinct()).select(*late_key).distinct(), "late-lines")
        late = late.union(found)
        # a word or tile with more partners has been searched up to the last one it gave
        still = pairs.where("more").groupBy(F.col("late_doc").alias("doc_id"), F.col("late_line").alias("line")).agg(F.min(F.struct("apart", "early_doc", "early_line")).alias("after"))
        still = still.select("doc_id", "line", F.col("after.apart").alias("after_apart"), F.col("after.early_doc").alias("after_doc"), F.col("after.early_line").alias("after_line"))
        tries *= 8
    late = late.select(F.col("late_doc").alias("first_doc"), F.col("late_line").alias("first_line"), F.lit(True).alias("late"))
    starts = first.select("words", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line")).join(late, ["first_doc", "first_line"], "left")
    copy = (F.col("doc_id") != F.col("first_doc")) | (F.col("line") != F.col("first_line"))
    return lines.select("words", "doc_id", "line").join(starts, "words").where(copy | F.coalesce("late", F.lit(False))).select("doc_id", "line").distinct()


def drop_lines(docs: DataFrame, lines: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the given (doc_id, line) lines of their texts. Documents of which no
    line is left stay, with an empty text."""
    gone = lines.groupBy(F.col("doc_id").alias("_key")).agg(F.collect_set("line").alias("_lines"))
    rows = docs.join(gone, F.col(key).cast("long") == F.col("_key"), "left")
    left = F.array_join(F.filter(F.split(F.col(text), "\n", -1), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    return rows.withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(left)).select(*docs.columns)
