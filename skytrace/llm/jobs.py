"""The text jobs over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import fingerprints, line_dedup, minhash, packing, pieces, quality, ranking, simhash, suffix_dedup, token_counts, toxicity, url_filter
from skytrace.llm.neighbours import with_next_text
from skytrace.llm.tokens import tokenizer_json
from skytrace.sources.tables import read_table

#: Texts of more tokens than this are marked.
TOKEN_LIMIT = 1024
#: Mean log-likelihood ratio per n-gram below which a text is unlike trusted text.
LEAST_RATIO = -0.1
#: Verdicts for hosts and their subdomains, by the start of the path; the longest rule wins.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def is_held_out(key: Column | str) -> Column:
    """One key in five, by the CRC-32 of its text, is kept out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary") if isinstance(key, str) else key) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> toxicity.ToxicityModel:
    """The model learned from the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train(read_table(spark, data_dir, "documents") if docs is None else docs, labels.where(~is_held_out("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    score = toxicity.toxicity_score(toxicity_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", is_held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    count = token_counts.token_count(tokenizer_json("byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edit that takes its last third from the next
    document, with their likeness: how far a fingerprint can be trusted to follow an edit."""
    docs = with_next_text(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", fingerprints.fingerprint_edit("text", "next_text").alias("f")).select("doc_id", "f.*")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its lines nearly repeat an earlier line of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    lines = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(F.count("*").alias("n_removed"), F.sort_array(F.collect_set("line")).alias("removed_lines"))  # of one text each
    return docs.select("doc_id").join(lines, "doc_id", "left").select("doc_id", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        digest = pieces.piece_digest(f.read())
    return read_table(spark, data_dir, "documents").select("doc_id", digest("text").alias("p")).select("doc_id", "p.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping: long enough, not too
    repetitive, and not unlike the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.ratio_score(quality.fit_ratio(docs, read_table(spark, data_dir, "labels")))
    docs = docs.select("doc_id", quality.text_counts("text").alias("c"), score("text").alias("ratio")).select("doc_id", "c.*", "ratio")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return docs.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and allow/block verdict of every page's URL."""
    labels, urls = zip(*url_filter.LABELLED_URLS, strict=True)
    model = url_filter.fit([*map(url_filter.split_url, urls)], [*labels])
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES, model)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    docs = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def document_shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share four fifths of their word pairs, and whether
    the document is the one to keep."""
    groups = minhash.near_duplicate_sets(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for every benchmark item, to find leaked test material."""
    return ranking.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
