"""Statistics over feature rows: counts, shares, correlations, classification metrics,
fingerprints, quantiles and drift. Counts and metrics are single aggregate passes with map-side
combine."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, functions as F


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value and each value's share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_rows") / total)


def correlation_pairs(df: DataFrame, cols, min_abs: float = 0.7) -> DataFrame:
    """Pearson r of every column pair a < b (code-point order) over rows where both are
    non-null, kept when |r| >= min_abs.

    Each row emits one (pair, a, b) entry per pair through a single higher-order transform
    over a constant pair list, and one small grouped aggregate follows; partial aggregation
    leaves at most one row per pair and task to shuffle, and the plan stays small however
    many columns there are."""
    cols = sorted(cols)
    pairs = list(combinations(range(len(cols)), 2))
    values = F.array(*[F.col(c).cast("double") for c in cols])
    plist = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])
    entries = F.transform(plist, lambda p: F.struct(p["i"].alias("i"), p["j"].alias("j"),
                                                     values[p["i"]].alias("a"), values[p["j"]].alias("b")))
    long = df.select(F.explode(entries).alias("e")).select("e.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    # covariance over the product of deviations; a constant side (deviation 0) gives null
    r = long.groupBy("i", "j").agg(F.try_divide(F.covar_samp("a", "b"),
                                                F.stddev_samp("a") * F.stddev_samp("b")).alias("r"))
    names = F.array(*[F.lit(c) for c in cols])
    return (r.where(F.col("r").isNotNull() & ~F.isnan("r") & (F.abs("r") >= min_abs))
            .select(names[F.col("i")].alias("column_a"), names[F.col("j")].alias("column_b"), "r"))


def ratio(num, den):
    return F.coalesce(F.try_divide(num, F.when(den != 0, den)), F.lit(0.0))


def classification_report(df: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """Accuracy, precision, recall, F1 (class 1 positive, 0 when a divisor is 0) and counts."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                    F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return counts.select(
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        "tp", "fp", "tn", "fn")


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free 64-bit fingerprint of the multiset of rows.

    Each row is hashed over all columns in name order (so storage order does not matter),
    together with the names of its null columns (so nulls in different places differ); the
    row hashes are summed modulo 2^64, which is independent of row order and partitioning and
    changes when a row is added, removed, repeated or altered."""
    cols = sorted(df.columns)
    h1 = F.xxhash64(*[F.col(c) for c in cols], F.lit(len(cols)))
    nulls = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    row_hash = F.xxhash64(nulls, h1).cast("decimal(20,0)")
    total = F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)"))
    wrapped = F.pmod(total, F.lit("18446744073709551616").cast("decimal(38,0)"))
    signed = F.when(wrapped >= F.lit("9223372036854775808").cast("decimal(38,0)"), wrapped - F.lit("18446744073709551616").cast("decimal(38,0)")).otherwise(wrapped)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), signed.cast("long").alias("fingerprint"))


def distinct_counts(df: DataFrame, cols: dict) -> DataFrame:
    """Exact distinct non-null counts, one column per entry of {name: column}."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(n) for n, c in cols.items()])


def exact_quantiles(df: DataFrame, group: str, value: str, parts: int = 10, slices: int = 200) -> DataFrame:
    """(group, edges, n): for each group the value at position ceil(k * n / parts) of its n non-null
    values in ascending order, for k = 1 .. parts - 1.

    Equal values are counted first. Approximate quantiles then cut the rest into slices of about
    equal size, so that no task sorts more than a slice of a group."""
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count("*").alias("c"))
    cuts = counts.groupBy("g").agg(F.percentile_approx("v", [i / slices for i in range(1, slices)], 10 * slices).alias("cuts"))
    sliced = counts.join(cuts, "g").withColumn("slice", F.size(F.filter("cuts", lambda x: x < F.col("v")))).drop("cuts")
    before = F.sum("c").over(Window.partitionBy("g").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sliced.groupBy("g", "slice").agg(F.sum("c").alias("c"))
    sizes = sizes.select("g", "slice", F.coalesce(before, F.lit(0)).alias("before"), F.sum("c").over(Window.partitionBy("g")).alias("n"))
    last = F.col("before") + F.sum("c").over(Window.partitionBy("g", "slice").orderBy("v"))
    placed = sliced.join(sizes, ["g", "slice"]).withColumn("last", last)
    k = F.explode(F.sequence(F.lit(1), F.lit(parts - 1)))
    edges = placed.select("g", "v", "n", "c", "last", k.alias("k")).withColumn("at", F.ceil(F.col("k") * F.col("n") / parts))
    edges = edges.where((F.col("at") <= F.col("last")) & (F.col("at") > F.col("last") - F.col("c")))
    edges = edges.groupBy("g").agg(F.sort_array(F.collect_list(F.struct("k", "v"))).alias("e"), F.first("n").alias("n"))
    return edges.select(F.col("g").alias(group), F.transform("e", lambda x: x["v"]).alias("edges"), "n")


def population_stability(rows: DataFrame, features: list[str], is_training: Column, period: Column, least_share: float = 1e-4) -> DataFrame:
    """(feature, period, n_rows, null_share, psi): how far each period's values of a feature have
    moved from the training rows', by the population stability index over the training deciles and
    a bin for nulls. psi is null for a feature without training values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    values = rows.select(is_training.alias("training"), F.when(~is_training, period).alias("period"), pairs.alias("p")).select("training", "period", "p.*")
    edges = exact_quantiles(values.where("training"), "feature", "value")  # a row per feature
    bin_ = F.when(F.col("value").isNotNull(), F.size(F.filter("edges", lambda x: x < F.col("value")))).otherwise(10)
    binned = values.join(F.broadcast(edges), "feature", "left").withColumn("bin", bin_)
    counts = binned.groupBy("feature", "training", "period").agg(F.count("*").alias("n_rows"), F.array(*[F.count_if(F.col("bin") == i) for i in range(11)]).alias("bins"), F.first("n").alias("n"))
    share = lambda bins, n: F.transform(bins, lambda c: F.greatest(c / n, F.lit(least_share)))
    trained = counts.where("training").select("feature", share(F.col("bins"), F.col("n_rows")).alias("q"))
    found = counts.where("not training").join(F.broadcast(trained), "feature", "left").withColumn("p", share(F.col("bins"), F.col("n_rows")))
    psi = F.aggregate(F.zip_with("p", "q", lambda p, q: (p - q) * F.ln(p / q)), F.lit(0.0), lambda s, x: s + x)
    return found.select("feature", "period", "n_rows", (F.col("bins")[10] / F.col("n_rows")).alias("null_share"), F.when(F.col("n") > 0, psi).alias("psi"))
