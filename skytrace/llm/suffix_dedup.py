"""Removing long passages that occur earlier in the corpus, byte by byte.

A window of WINDOW bytes goes if the same bytes also start earlier. Equal windows contain the
same anchor (the place of the smallest hash of CORE bytes in them), so texts only need to be
compared around anchors that occur more than once. There, a suffix array brings equal windows
together, or their hashes if an anchor has too many surroundings for one array."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from skytrace.llm.groups import run_numbers, whole_groups
from skytrace.llm.suffixes import suffix_array
from skytrace.sources.tables import cut_lineage

WINDOW = 100
CORE = 32
#: Windows that contain an anchor start up to this many bytes before it.
REACH = WINDOW - CORE
#: Passages are gathered up to about this many bytes for one suffix array.
BLOCK = 200_000
#: Texts whose anchors are held at once.
TEXTS = 500
#: Anchors with more different surroundings than this have their windows compared by hash.
MANY = BLOCK // (REACH + WINDOW)


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, and the hashes of their CORE bytes: every window of
    WINDOW bytes holds one, at a place that depends on the window's bytes alone."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    width, factor = 1, 0x9E3779B97F4A7C15
    while width < CORE:
        code = code[:-width] * np.uint64(factor) + code[width:]
        width, factor = 2 * width, factor * factor & 0xFFFFFFFFFFFFFFFF
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    code ^= code >> np.uint64(29)
    low = _sliding(np.minimum, code, REACH + 1)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, low, edge]), REACH + 1) == code)
    return at, code[at]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors of each text with a hash of what lies around them. Of equal surroundings in
    TEXTS texts only the first can be the first of the corpus; the others are marked ``again``."""
    for batch in (b[i : i + TEXTS] for b in batches for i in range(0, len(b), TEXTS)):
        keys, places, cores, rounds = [], [], [], []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            data = _utf8(text)
            at, core = anchors(data)
            keys.append(np.full(len(at), doc, np.int64))
            places.append(at)
            cores.append(core)
            rounds.append(np.fromiter((xxh64_intdigest(data[max(p - REACH, 0) : p + WINDOW]) for p in at.tolist()), np.uint64, len(at)))
        rows = pd.DataFrame({"core": np.concatenate(cores).view(np.int64), "around": np.concatenate(rounds).view(np.int64), "doc_id": np.concatenate(keys), "at": np.concatenate(places)})
        rows = rows.sort_values(["core", "around", "doc_id", "at"]).drop_duplicates()
        yield rows.assign(again=rows.duplicated(["core", "around"]).to_numpy())


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by (core, around, doc_id, at): keep those that were seen before (``again``)
    and the first of each surroundings where a core has several. Only the last row and the first
    of its core are held, however many rows a core has."""
    columns = ["core", "around", "doc_id", "at"]
    last, lone = None, None  # the row before, and the new surroundings before if its core had no others yet
    core = None  # of the new surroundings before
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        same, seen = rows.duplicated(columns).to_numpy(), rows.duplicated(["core", "around"]).to_numpy()
        rows = rows.assign(again=rows["again"].to_numpy(bool) | seen)
        if last is not None:
            rows, same = rows[1:], same[1:]
        last = batch[-1:]
        rows = rows[~same]
        yield rows.loc[rows["again"], ["core", "doc_id", "at", "again"]]
        new = rows.loc[~rows["again"], ["core", "doc_id", "at", "again"]]
        if not len(new):
            continue
        cores = new["core"].to_numpy()
        if lone is not None and cores[0] == core:
            yield lone
        before = np.r_[core is not None and cores[0] == core, cores[1:] == cores[:-1]]
        several = before | np.r_[cores[1:] == cores[:-1], False]
        yield new[several]
        core, lone = cores[-1], None if several[-1] else new[-1:]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Start and hash of every window in the passages."""
    for rows in batches:
        for some in np.array_split(np.arange(len(rows)), len(rows) // 1000 + 1):
            part = rows.iloc[some]
            found = [(doc, start + k, xxh3_128_digest(x[k : k + WINDOW])) for doc, start, x in zip(part["doc_id"], part["start"], part["passage"], strict=True) for k in range(len(x) - WINDOW + 1)]
            yield pd.DataFrame(found, columns=["doc_id", "start", "window"])


def repeated_windows(passages: list[bytes], doc: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(document, first byte, end) of the runs of bytes in ``passages`` that are covered by
    windows which also start earlier, in a document of smaller id or before in the same."""
    sizes = np.array([len(p) + 1 for p in passages])
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int64) + 1
    text[begin + sizes - 1] = 0
    owner = np.repeat(np.arange(len(passages)), sizes)
    inside = np.arange(len(text)) + WINDOW <= (begin + sizes - 1)[owner]
    ranked = suffix_array(text)
    ranked = ranked[inside[ranked]]
    if len(ranked) < 2:
        return
    windows = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint16), WINDOW)
    new = np.ones(len(ranked), bool)
    for i in range(1, len(ranked), 50_000):
        new[i : i + 50_000] = (windows[ranked[i : i + 50_000]] != windows[ranked[i - 1 : i - 1 + len(ranked[i : i + 50_000])]]).any(1)
    of, byte = doc[owner[ranked]], start[owner[ranked]] + ranked - begin[owner[ranked]]
    order = np.lexsort((byte, of, np.cumsum(new)))
    of, byte, new = of[order], byte[order], np.r_[True, np.diff(np.cumsum(new)[order]) > 0]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (of != of[lead]) | (byte != byte[lead])
    of, byte = of[later], byte[later]
    if not len(of):
        return
    order = np.lexsort((byte, of))
    of, byte = of[order], byte[order]
    cut = np.flatnonzero(np.r_[True, (np.diff(of) != 0) | (np.diff(byte) > WINDOW)])
    for a, b in zip(cut, np.r_[cut[1:], len(of)], strict=True):
        yield int(of[a]), int(byte[a]), int(byte[b - 1]) + WINDOW


def _shared(group: np.ndarray, sides: list[bytes]) -> np.ndarray:
    """How many first bytes of each string another one of its group has too."""
    width = -(-REACH // 8) * 8
    rows = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in sides), np.uint8).reshape(-1, width)
    order = np.lexsort((*rows.view(">u8").T[::-1], group))
    rows, group = rows[order], group[order]
    differs = np.concatenate([rows[1:] != rows[:-1], np.ones((len(rows) - 1, 1), bool)], 1)
    same = np.where(group[1:] == group[:-1], differs.argmax(1), 0)
    out = np.zeros(len(rows), np.int64)
    out[order] = np.maximum(np.r_[0, same], np.r_[same, 0])
    return np.minimum(out, [len(x) for x in sides])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated runs in passages sorted by core.

    A passage is first trimmed to what another one around the same core may share. Equal ones
    are then one text, and suffix arrays compare the different ones, several cores at a time."""
    for rows in whole_groups(batches, ["core"]):
        group, texts, before = run_numbers(rows, ["core"]), rows["passage"].tolist(), rows["before"].tolist()
        left = _shared(group, [x[:b][::-1] for x, b in zip(texts, before, strict=True)])
        right = _shared(group, [x[b + CORE :] for x, b in zip(texts, before, strict=True)])
        cut = [x[b - l : b + CORE + r] for x, b, l, r in zip(texts, before, left, right, strict=True)]
        rows = pd.DataFrame({"group": group, "doc_id": rows["doc_id"], "start": rows["start"] + rows["before"] - left, "passage": cut})
        rows = rows[left + CORE + right >= WINDOW].sort_values(["group", "doc_id", "start"])
        rows = rows.drop_duplicates()  # in periodic text, several anchors give the same passage
        again = rows.duplicated(["group", "passage"])
        known = rows[again]
        yield pd.DataFrame({"doc_id": known["doc_id"], "start": known["start"], "end": known["start"] + known["passage"].str.len()})
        rows = rows[~again]
        rows = rows[rows.duplicated("group", keep=False)]
        for _, part in rows.groupby((rows["passage"].str.len().groupby(rows["group"]).transform("sum").where(~rows.duplicated("group"), 0).cumsum() // BLOCK).to_numpy()):
            found = repeated_windows(part["passage"].tolist(), part["doc_id"].to_numpy(), part["start"].to_numpy())
            yield pd.DataFrame([*found], columns=["doc_id", "start", "end"], dtype="int64")


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, end) of bytes to remove, in overlapping runs."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    found = texts.where(F.octet_length("text") >= WINDOW).mapInPandas(_anchor_rows, "core long, around long, doc_id long, at long, again boolean")
    # what is known to be repeated needs no partner, so it is dealt out by document
    found = found.withColumn("core", F.when(F.col("again"), F.xxhash64("doc_id", "at")).otherwise(F.col("core")))
    found = found.repartition("core").sortWithinPartitions("core", "around", "doc_id", "at").mapInPandas(_repeats, "core long, doc_id long, at long, again boolean")
    found = cut_lineage(spark, found, "anchors")
    known = found.where("again").select("doc_id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + WINDOW).alias("end"))

    def passages(anchors: DataFrame) -> DataFrame:
        anchors = anchors.groupBy("doc_id").agg(F.collect_list(F.struct("core", "at")).alias("anchors"))  # a few per text
        return (
            texts.join(anchors, "doc_id")
            .select("doc_id", F.encode("text", "utf-8").alias("data"), F.explode("anchors").alias("a"))
            .select("doc_id", "a.core", F.greatest(F.col("a.at") - REACH, F.lit(0)).alias("start"), F.col("a.at").alias("at"), "data")
            .select("doc_id", "core", "start", (F.col("at") - F.col("start")).alias("before"), F.expr("substring(data, cast(start + 1 as int), cast(at - start as int) + %d)" % WINDOW).alias("passage"))
        )

    new = found.where("not again")
    frequent = cut_lineage(spark, new.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > MANY).select("core"), "frequent-anchors")
    compared = passages(new.join(frequent, "core", "left_anti")).repartition("core").sortWithinPartitions("core", "doc_id", "start").mapInPandas(_compare, "doc_id long, start long, end long")
    spans = known.unionByName(compared)
    if frequent.isEmpty():
        return spans
    windows = passages(new.join(frequent, "core", "left_semi")).select("doc_id", "start", "passage").mapInPandas(_windows, "doc_id long, start long, window binary")
    windows = cut_lineage(spark, windows, "windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").select("window", "first")
    later = windows.join(first, "window").where(F.struct("doc_id", "start") != F.col("first"))
    return spans.unionByName(later.select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def _cut_rows(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text, the number of removed bytes and of removed runs."""
    rows = []
    for x, runs in zip(text, spans, strict=True):
        data = _utf8(x)
        kept, at, removed = [], 0, 0
        for start, end in _merged(runs, len(data)):
            kept.append(data[at:start])
            at, removed = end, removed + 1
        left = b"".join([*kept, data[at:]])
        rows.append((len(data), len(data) - len(left), removed, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _merged(runs, size: int) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], min(r["end"], size)) for r in (runs if runs is not None else ())):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``cut``: n_bytes, n_removed, n_spans, kept_sha256 and
    kept_text (without characters that a cut has torn apart).

    Null and short texts lose nothing, nor do rows of null key. Repeated rows of one key count
    as the same text. Matches never reach over the end of a text."""
    spans = repeated_spans(docs, key, text).groupBy(F.col("doc_id").alias("_key")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))  # of one text each
    cut = F.pandas_udf(_cut_rows, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    rows = docs.join(spans, F.col(key).cast("long") == F.col("_key"), "left")
    return rows.withColumn("cut", cut(F.col(text), F.col("_spans"))).drop("_key", "_spans")
