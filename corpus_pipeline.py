"""A text corpus from raw documents to packed training sequences.

``run(spark, data_dir)`` applies the stages in order; each one's result is written to the shared
folder of the session and read again as the next one's documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import jobs
from skytrace.llm.line_dedup import drop_lines, repeated_lines
from skytrace.llm.packing import pack
from skytrace.llm.simhash import near_duplicates
from skytrace.llm.suffix_dedup import remove_repeats
from skytrace.llm.tokens import tokenizer_json
from skytrace.llm.toxicity import toxicity_score
from skytrace.sources.tables import cut_lineage, read_table


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with another column as its text, and the length to match."""
    docs = docs.withColumn("text", F.col(text))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return docs.where(toxicity_score(jobs.toxicity_model(spark, data_dir))("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that nearly repeat an earlier one go, and documents of which nothing is left."""
    return _with_text(drop_lines(docs, repeated_lines(docs)), "text").where(F.trim("text", F.lit(" \t\n\v\f\r")) != "").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document of the smallest id stays."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that occur earlier in the corpus go; all documents stay."""
    return _with_text(remove_repeats(docs), "cut.kept_text").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What is left, as pieces of training sequences."""
    return pack(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
