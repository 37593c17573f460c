"""Feature-row keys: the current row of each key, coordinate parsing, event time."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..schemas import FEATURE_KEY


def parse_coordinate(text) -> Column:
    """Decimal text to double; text that is not a plain decimal number gives null."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))


def full_key(df: DataFrame, key=FEATURE_KEY) -> DataFrame:
    """Rows whose key has no null part."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def current_rows(df: DataFrame, key=FEATURE_KEY, version=("written_at", "ingest_seq")) -> DataFrame:
    """Per key with no null part, the row with the greatest version columns (last write wins).

    A row_number = 1 filter lets Spark insert a per-partition group limit before the shuffle,
    so repeated writes of a key are cut down map-side."""
    w = Window.partitionBy(*key).orderBy(*[F.col(v).desc() for v in version])
    return (full_key(df, key)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def latest_by(df: DataFrame, group, order) -> DataFrame:
    """Per group, the row greatest in the order columns (all descending)."""
    w = Window.partitionBy(*group).orderBy(*[F.col(o).desc() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
