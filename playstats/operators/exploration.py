"""Exploratory profiles: table shape, numeric and text profiles, time patterns, activity.

Exact quartiles of columns with few distinct values (play counts, day gaps,
durations) use Spark's exact ``percentile``, whose buffer holds one entry per
distinct value. Columns with about one distinct value per row (ids, times)
use ``exact_quantiles``: counted values, range-partitioned and ranked by their
weight, so no task holds more than its own partition, however often one value occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions import flag_mean, timestamp_to_epoch_seconds
from playstats.session import checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: place, name, Spark type name, non-null count, table rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("non_null"), F.col("_rows").alias("rows"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")


def _as_number(df: DataFrame, column: str):
    dtype = df.schema[column].dataType.simpleString()
    if dtype.startswith("timestamp"):
        return timestamp_to_epoch_seconds(column)
    return F.col(column).cast("double")


def exact_quantiles(values: DataFrame, column: str, probs=QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact quantiles of one numeric column, interpolated linearly at p x (n - 1).

    One row with a column per probability (``q0``, ``q1``, ...); no row
    without a value.
    """
    keyed = values.select(F.lit(0).alias("_all"), F.col(column).alias("_value"))
    return grouped_exact_quantiles(keyed, "_all", "_value", probs, partitions).drop("_all")


def grouped_exact_quantiles(values: DataFrame, key: str, value: str, probs=QUARTILES,
                            partitions: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` for every ``key``, from weighted ranks.

    Equal values are counted first, so one that most rows share is a single
    row from then on. The counted values are range-partitioned; the total of
    each (key, partition) block tells which blocks hold the wanted ranks, and
    only those are ranked value by value. The block table has at most keys x
    partitions rows. One row per key with columns ``q0``, ``q1``, ...
    """
    spark = values.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (values.select(key, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
               .groupBy(key, "v").agg(F.count(F.lit(1)).alias("_rows"))
               .repartitionByRange(parts, key, "v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counted.groupBy(key, "_part").agg(F.sum("_rows").alias("_size"))
              .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_size").over(Window.partitionBy(key))))
    positions = [F.lit(p) * (F.col("_n") - 1) for p in probs]

    def holds(rank, start, size):
        return (rank >= F.col(start)) & (rank < F.col(start) + F.col(size))

    wanted = F.lit(False)
    for pos in positions:
        wanted = wanted | holds(F.floor(pos), "_offset", "_size") | holds(F.ceil(pos), "_offset", "_size")
    upto = Window.partitionBy(key, "_part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counted.join(F.broadcast(blocks.where(wanted)), [key, "_part"])
              .withColumn("_first", F.col("_offset") + F.sum("_rows").over(upto) - F.col("_rows")))
    aggs = []
    for i, pos in enumerate(positions):
        lo = F.max(F.when(holds(F.floor(pos), "_first", "_rows"), F.col("v")))
        hi = F.max(F.when(holds(F.ceil(pos), "_first", "_rows"), F.col("v")))
        aggs.append((lo + (hi - lo) * F.first(pos - F.floor(pos))).alias(f"q{i}"))
    return ranked.groupBy(key).agg(*aggs)


NUMERIC_COLUMNS = ("event_id", "user_id", "stream_duration_seconds", "stream_timestamp")


def numeric_profile(plays: DataFrame, columns=NUMERIC_COLUMNS, approx: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric or time column.

    Times are seconds since 1970-01-01 00:00:00 and get no deviation. All
    columns are unpivoted into (column_name, x) and profiled together: one
    aggregation for the moments and one sort for the exact quartiles.
    ``approx=True`` uses ``percentile_approx`` (rank error about 1/accuracy
    of the count) instead of the sort.
    """
    times = [c for c in columns if plays.schema[c].dataType.simpleString().startswith("timestamp")]
    long = plays.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_number(plays, c).alias("x")) for c in columns]))
        .alias("p")).select("p.*")
    std = F.when(F.col("column_name").isin(times), F.lit(None).cast("double")).otherwise(F.stddev_samp("x"))
    stats = long.groupBy("column_name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), std.alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    if approx:
        q = F.percentile_approx("x", list(QUARTILES), accuracy)
        quart = long.groupBy("column_name").agg(q.alias("q")).select(
            "column_name", *[F.col("q")[i].alias(f"q{i}") for i in range(3)])
    else:
        quart = grouped_exact_quantiles(long, "column_name", "x")
    return (stats.join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", F.col("q0").alias("q25"),
                    F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


TEXT_COLUMNS = ["track_id", "track_name", "artists", "album_name", "track_genre", "device_type",
                "subscription_type"]


def categorical_profile(plays: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its frequency per text column.

    Values are counted per (column, value) with map-side combining; the top
    value is found by two aggregations (highest count, then smallest value
    at that count), never by sorting all values of a column in one task.
    """
    long = (plays.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"))
        .select("p.*").where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.max("n").alias("freq"))
    top = (counts.join(per_col.select("column_name", "freq"), "column_name")
           .where(F.col("n") == F.col("freq"))
           .groupBy("column_name").agg(F.min("value").alias("top")))
    names = plays.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                               "column_name string, _order int")
    return (names.join(per_col, "column_name", "left").join(top, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top",
                    F.coalesce("freq", F.lit(0)).cast("long").alias("freq")))


def rate_by(plays: DataFrame, key: str, flag: str, name: str) -> DataFrame:
    """Mean of a flag (1/0 over non-null values) per non-null key value."""
    return (plays.where(F.col(key).isNotNull()).groupBy(key)
            .agg(flag_mean(flag).alias(name)))


def skip_by_subscription(plays: DataFrame) -> DataFrame:
    return rate_by(plays, "subscription_type", "skip_flag", "skip_rate")


def completion_by_subscription(plays: DataFrame) -> DataFrame:
    return rate_by(plays, "subscription_type", "completed_flag", "completion_rate")


def skip_by_device(plays: DataFrame) -> DataFrame:
    return rate_by(plays, "device_type", "skip_flag", "skip_rate")


# English weekday names, Monday first, as the weekday chart labels them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def plays_by_weekday(plays: DataFrame) -> DataFrame:
    """Plays per weekday, Monday (0) to Sunday (6); a weekday without plays has null."""
    spark = plays.sparkSession
    days = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "day_number int, day_name string")
    counts = (plays.where(F.col("stream_timestamp").isNotNull())
              .groupBy(F.weekday(F.to_date("stream_timestamp")).alias("day_number"))
              .agg(F.count(F.lit(1)).alias("plays")))
    return days.join(counts, "day_number", "left").select("day_number", "day_name", "plays")


def plays_by_hour(plays: DataFrame) -> DataFrame:
    """Plays per hour of day that occurs in the data."""
    return (plays.where(F.col("stream_timestamp").isNotNull())
            .groupBy(F.hour("stream_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_per_user(plays: DataFrame) -> DataFrame:
    """Play rows per user."""
    return plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))


def summary(values: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of one column.

    For small-domain columns (play counts) the exact ``percentile`` buffer
    holds one entry per distinct value.
    """
    x = F.col(column).cast("double")
    q = F.percentile(x, list(QUARTILES))
    return (values.agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                       F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
            .select("count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"))


def plays_per_user_summary(counts: DataFrame) -> DataFrame:
    return summary(counts, "plays")


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (widened by 0.5 each way when equal).

    Bin k covers [lower, upper); the last bin also holds the maximum. Empty
    bins are listed with 0.
    """
    spark = values.sparkSession
    bounds = values.agg(F.min(column).cast("double").alias("lo"), F.max(column).cast("double").alias("hi"))
    same = F.col("lo") == F.col("hi")
    bounds = bounds.select(F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                           F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    x = F.col(column).cast("double")
    # floor((x - lo) * bins / (hi - lo)) + 1: for whole-number counts the
    # quotient of two exact doubles is rounded once, so values on a bin edge
    # land in the upper bin exactly; the maximum joins the last bin.
    bin_of = F.least(F.lit(bins), F.floor((x - lo) * F.lit(bins) / (hi - lo)) + 1).cast("int")
    counts = values.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo) / F.lit(bins)
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def plays_per_user_histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(counts, "plays", bins)


# Engagement segments by plays per user: label and inclusive upper bound; each
# starts just above the previous bound (the first above 0).
SEGMENTS = [("Light", 100), ("Moderate", 200), ("Heavy", 400), ("Power", 100000)]


def engagement_segments(counts: DataFrame) -> DataFrame:
    """Users per segment, in segment order; empty segments show 0, larger counts none."""
    spark = counts.sparkSession
    plays = F.col("plays")
    label = None
    lower = 0
    for name, upper in SEGMENTS:
        cond = (plays > lower) & (plays <= upper)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        lower = upper
    tally = (counts.select(label.alias("segment")).where(F.col("segment").isNotNull())
             .groupBy("segment").agg(F.count(F.lit(1)).alias("users")))
    names = spark.createDataFrame([(n, i + 1) for i, (n, _) in enumerate(SEGMENTS)],
                                  "segment string, position int")
    return (names.join(tally, "segment", "left")
            .select("segment", "position", F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def top_by_count(df: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The k rows with the highest count, ties by key ascending, with their place."""
    order = [F.col(count).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_artists(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k most played non-null artist strings."""
    counts = (plays.where(F.col("artists").isNotNull()).groupBy("artists")
              .agg(F.count(F.lit(1)).alias("plays")))
    return top_by_count(counts, "artists", "plays", k).select("artists", "plays", "position")


def top_users(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most active users by play rows."""
    return top_by_count(counts, "user_id", "plays", k).select("user_id", "plays", "position")


def catalog_profile(raw: DataFrame) -> DataFrame:
    """Size, missing values per column, repeated track ids and fully repeated rows."""
    cols = raw.columns
    n = F.count(F.lit(1))
    base = raw.agg(n.alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                                      for i, c in enumerate(cols)])
    ids = raw.groupBy("track_id").agg(n.alias("_n")).agg(
        n.alias("_groups"), F.count("track_id").alias("_distinct"))
    whole = raw.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(n.alias("_n")).agg(n.alias("_rows_distinct"))
    groups = ids.select("_groups").scalar()
    distinct_ids = ids.select("_distinct").scalar()
    distinct_rows = whole.select("_rows_distinct").scalar()
    null = F.lit(None).cast("string")
    structs = [F.struct(F.lit("rows").alias("metric"), null.alias("column"), F.col("rows").alias("value")),
               F.struct(F.lit("columns").alias("metric"), null.alias("column"),
                        F.lit(len(cols)).cast("long").alias("value"))]
    structs += [F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("column"),
                         F.col(f"n{i}").alias("value")) for i, c in enumerate(cols)]
    structs += [
        F.struct(F.lit("surplus_track_ids").alias("metric"), F.lit("track_id").alias("column"),
                 (F.col("rows") - groups).alias("value")),
        F.struct(F.lit("distinct_track_ids").alias("metric"), F.lit("track_id").alias("column"),
                 distinct_ids.alias("value")),
        F.struct(F.lit("duplicate_rows").alias("metric"), null.alias("column"),
                 (F.col("rows") - distinct_rows).alias("value"))]
    return base.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


def approx_monthly_listeners(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners and plays per calendar month (HyperLogLog++).

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away; months themselves are exact groups.
    """
    return (plays.groupBy(F.trunc(F.to_date("stream_timestamp"), "month").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"),
                 F.approx_count_distinct("event_id", rsd).alias("approx_streams")))

