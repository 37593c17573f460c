"""The next row's text in a total order, without sorting the table in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, next_text) per document, where the next document has the next smaller key;
    after the last comes the first again. A lone document is its own next.

    Existing keys cut the table into slices of about equal size. The first document of each
    slice is also sent to the slice before, so every slice finds all its next texts itself.
    Rows of equal key are ordered by text; null keys come last."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts, top = rows.agg(F.percentile_approx("key", [i / slices for i in range(1, slices)] or [1.0], 100 * slices), F.max("key")).first()
    cuts = sorted({*(cuts or []), top} - {None}, reverse=True)  # the first key of each slice
    first = F.array(*map(F.lit, cuts)).cast("array<long>")
    number = F.size(F.filter(first, lambda c: c >= F.col("key"))) if cuts else F.lit(0)
    number = F.when(F.col("key").isNull(), F.lit(len(cuts))).otherwise(number)
    rows = rows.withColumn("slice", number)
    last = rows.agg(F.max("slice")).first()[0]
    # 0: in its own slice; 1: looked at by the slice before; 2: the very first, looked at by the last slice
    seen_by = [F.struct(F.col("slice"), F.lit(0).alias("role"))]
    opens = F.col("key").isin(cuts) & (F.col("slice") > 1) if cuts else F.lit(False)
    before = F.when(opens, F.struct((F.col("slice") - 1).alias("slice"), F.lit(1).alias("role")))
    wraps = F.when(F.col("key").eqNullSafe(F.lit(top)), F.struct(F.lit(last).alias("slice"), F.lit(2).alias("role")))
    rows = rows.select("key", "text", F.explode(F.array_compact(F.array(*seen_by, before, wraps))).alias("at"))
    order = Window.partitionBy("at.slice").orderBy((F.col("at.role") == 2), F.col("key").desc_nulls_last(), F.col("at.role"), "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("at.role = 0").select(F.col("key").alias(key), F.col("text").alias(text), "next_text")
