"""Seeded, partition-independent sampling: uniform numbers from key hashes, a distributed row
index, time-aware down-sampling and label boosting.

Every random choice is a function of (seed, row key), never of row order or partitioning,
so a rerun on other hardware draws the same rows."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..sources.tables import cut_lineage

TWO_53 = float(2 ** 53)


def uniform(seed: int, *cols) -> Column:
    """A number in [0, 1) determined by the seed and the given columns."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(TWO_53)


def row_positions(df: DataFrame, order, name: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add name = 0-based position of each row in the order of the given columns (ties
    broken arbitrarily but consistently within one run).

    Rows are range-partitioned on the order, counted per partition (one small row per
    partition), the counts turned into offsets, and each row numbered inside its own
    partition; no step gathers the rows in one task. The partitioned rows are stored first:
    range bounds come from a sample, so computing them twice could cut elsewhere."""
    order = [order] if isinstance(order, str) else list(order)
    parts = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = cut_lineage(df.sparkSession, df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()), "positions")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn") - 1)
            .drop("_pid", "_rn", "_off"))


def time_aware_downsample(df: DataFrame, label="label", t="current_flight_time", key="ingest_seq",
                          seed: int = 42) -> DataFrame:
    """Every minority-class row plus min(m, e) of the e majority rows whose UTC hour holds a
    minority row, chosen uniformly without replacement by seeded hash rank. The majority is
    the more frequent label (tie: 0). Without minority rows, all rows."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        return df
    majority = 0 if n0 >= n1 else 1
    m = min(n0, n1)
    hour = F.col(t) - F.pmod(F.col(t), F.lit(3600))
    d = df.withColumn("_hour", hour)
    minority_hours = d.where(F.col(label) != majority).select("_hour").distinct()
    eligible = d.where(F.col(label) == majority).join(minority_hours, "_hour", "left_semi")
    ranked = row_positions(eligible.withColumn("_u", uniform(seed, key)), ["_u", key])
    chosen = ranked.where(F.col("_pos") < m).drop("_pos", "_u")
    return d.where(F.col(label) != majority).unionByName(chosen).drop("_hour")


def force_positive_labels(df: DataFrame, label="contrail_formation", t="current_flight_time",
                          key="ingest_seq", frac: float = 0.05, seed: int = 42) -> DataFrame:
    """Draw round(frac * n) rows with replacement (draw j picks position floor(u_j * n) in key
    order, u_j seeded), then set label 1 on every row whose time equals a drawn row's time.
    Adds 'original' (the label before) and returns the rows with the new label."""
    spark = df.sparkSession
    n = df.count()
    k = int(round(frac * n))
    out = df.withColumn("original", F.col(label))
    if n == 0 or k == 0:
        return out
    draws = spark.range(k).select(F.floor(uniform(seed, F.col("id")) * F.lit(n)).cast("long").alias("_pos")).distinct()
    positioned = row_positions(df.select(key, t), key)
    drawn_times = positioned.join(draws, "_pos", "left_semi").select(F.col(t).alias("_ft")).distinct()
    forced = out.join(drawn_times, F.col(t) == F.col("_ft"), "left")
    return forced.withColumn(label, F.when(F.col("_ft").isNotNull(), F.lit(1)).otherwise(F.col(label))).drop("_ft")
