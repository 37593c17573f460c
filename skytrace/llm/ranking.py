"""Ranked lexical search: the documents that score highest for each of a set of query texts.

A document's vector holds the impact of each query term it contains; a query's vector holds the
terms' weights, and a score is their product. Vectors are ordered by length and cut into buckets.
A query passes over a bucket when even its longest vector, by the Cauchy-Schwarz inequality, can't
reach the scores already found. In the other buckets, the largest impact of every coordinate
tells which documents could still reach them, and only those are scored, in whole numbers.

Queries are taken in blocks of bounded size, each against all documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.sources.tables import cut_lineage

#: Bytes of query text in a block; a longer text is a block of its own.
BLOCK = 4_000_000
#: Impacts that a bucket holds, as documents times query terms.
BUCKET = 4_000_000
#: ASCII characters but letters and digits part terms; A-Z count as a-z.
_AS_TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included: runs of letters, digits and everything
    beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_AS_TERMS).split()


def term_counts(vocabulary: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the number of all its terms, and which terms of the
    vocabulary it holds how often."""

    @F.pandas_udf("n_terms long, term array<int>, tf array<int>")
    def counted(text: pd.Series) -> pd.DataFrame:
        rows = []
        for x in text:
            words = terms(x)
            known = np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int32)
            term, tf = np.unique(known, return_counts=True)
            rows.append((len(words), term, tf.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n_terms", "term", "tf"])

    return counted


def _search(queries: list[np.ndarray], weights: np.ndarray, top: int, floor: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The best documents of a task for each query: (query, doc_id, score). Vectors come longest
    first. floor: scores that the query's last place is known to reach."""
    lengths = np.array([np.sqrt((weights[q].astype(float) ** 2).sum()) for q in queries])
    size = max(1, BUCKET // max(1, len(weights)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = floor.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, object)) for _ in queries]
        for batch in batches:
            for start in range(0, len(batch), size):
                rows = batch.iloc[start : start + size]
                # a little is added, as lengths are rounded
                open_queries = np.flatnonzero(lengths * rows["length"].max() * (1 + 1e-9) >= least)
                if not len(open_queries):
                    continue
                impacts = np.zeros((len(weights), len(rows)), np.int64)
                holder = np.repeat(np.arange(len(rows)), [len(x) for x in rows["term"]])
                impacts[np.concatenate([*rows["term"]]), holder] = np.concatenate([*rows["impact"]])
                highest = impacts.max(axis=1) * weights
                ids = rows["doc_id"].to_numpy()
                for q in open_queries:
                    own = queries[q][np.argsort(-highest[queries[q]], kind="stable")]
                    # documents without any of the first terms can't reach the least score with the others
                    left = np.cumsum(highest[own][::-1])[::-1]
                    needed = own[left >= max(1, least[q])]
                    able = np.flatnonzero(impacts[needed].any(axis=0))
                    if not len(able):
                        continue
                    score = weights[own] @ impacts[np.ix_(own, able)]
                    keep = score >= max(1, least[q])
                    scores, docs = np.concatenate([best[q][0], score[keep]]), np.concatenate([best[q][1], ids[able[keep]]])
                    if len(scores) > top:
                        first = np.lexsort((pd.factorize(docs, sort=True)[0], -scores))[:top]
                        scores, docs = scores[first], docs[first]
                        least[q] = max(least[q], scores.min())
                    best[q] = scores, docs
        for q, (scores, docs) in enumerate(best):
            if len(scores):
                yield pd.DataFrame({"query": np.int32(q), "doc_id": docs, "score": scores})

    return search


def _rank_block(vectors: DataFrame, queries: list[np.ndarray], n_terms: int, top: int) -> DataFrame:
    """(query, rank, doc_id, score) of the best documents for the queries of one block, given as
    term numbers below ``n_terms``. vectors: doc_id, n_terms, term, tf."""
    spark = vectors.sparkSession
    total = vectors.where("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("l")).first()
    holders = vectors.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total.n) + 2) / (2 * F.col("df") + 1))).cast("long")
    weights = np.zeros(n_terms, np.int64)
    for row in holders.select("term", weight.alias("weight")).collect():  # as many as the block's terms at most
        weights[row.term] = row.weight
    scale = F.expr(f"20 * (50 + (50 * n_terms * {total.n}L) div {total.l or 1}L)")
    impact = F.expr("transform(tf, x -> (1000000000L * x) div (1000L * x + scale))")
    length = F.sqrt(F.aggregate("impact", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = vectors.where(F.size("term") > 0).withColumn("scale", scale).withColumn("impact", impact).select("doc_id", "term", "impact", length.alias("length"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(spark, rows.repartitionByRange(parts, F.col("length").desc(), "doc_id").sortWithinPartitions(F.col("length").desc()).withColumn("slice", F.spark_partition_id()), "impact-vectors")
    found = f"query int, doc_id {dict(vectors.dtypes)['doc_id']}, score long"
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    # the longest vectors first: their scores let the others be passed over
    head = rows.where("slice = 0").drop("slice").mapInPandas(_search(queries, weights, top, np.zeros(len(queries), np.int64)), found)
    head = cut_lineage(spark, head.withColumn("rank", place).where(F.col("rank") <= top), "first-ranks")
    floor = np.zeros(len(queries), np.int64)
    for row in head.where(F.col("rank") == top).collect():  # a row for each query at most
        floor[row["query"]] = row.score
    rest = rows.where("slice > 0").drop("slice").mapInPandas(_search(queries, weights, top, floor), found)
    return head.drop("rank").unionByName(rest).withColumn("rank", place).where(F.col("rank") <= top)


def _blocks(items: DataFrame) -> Iterator[list]:
    """The rows (item_id, text) in blocks of at most BLOCK bytes of text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        bytes_ = len(row.text or "") * 4
        if block and size + bytes_ > BLOCK:
            yield block
            block, size = [], 0
        block.append(row)
        size += bytes_
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_key, rank, key, score): for each item, the ``top`` documents with the highest score
    above 0; equal scores are ranked by ascending key.

    A term's weight falls with the number of documents that hold it; its impact in a document grows
    with its repeats, up to a bound, and falls with the document's length. An item's repeated terms
    count once. Texts that are null or without terms are never found, and items without terms find
    nothing. Items of equal key are ranked each on its own, repeated rows of documents too."""
    spark = docs.sparkSession
    out = None
    for block in _blocks(items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text"))):
        vocabulary: dict[bytes, int] = {}
        queries = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(row.text)}), np.int64) for row in block]
        counts = term_counts(vocabulary)(text)
        vectors = cut_lineage(spark, docs.select(F.col(key).alias("doc_id"), counts.alias("c")).select("doc_id", "c.*"), "term-vectors")
        named = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query int, item_id {dict(items.dtypes)[item_key]}")
        ranked = _rank_block(vectors, queries, len(vocabulary), top).join(F.broadcast(named), "query")
        ranked = ranked.select(F.col("item_id").alias(item_key), "rank", F.col("doc_id").alias(key), "score")
        out = ranked if out is None else out.unionByName(ranked)
    if out is None:
        types = dict(items.dtypes)[item_key], dict(docs.dtypes)[key]
        return spark.createDataFrame([], f"{item_key} {types[0]}, rank int, {key} {types[1]}, score long")
    return out
