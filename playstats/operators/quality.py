"""Data-quality checks, profiles of duplicates, and the publishing gate.

Each check is an aggregation that returns a few rows; only those rows ever
reach the Spark driver (the gate reads at most one row per check).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats import schemas
from playstats.functions import asc_last

CHECK_SCHEMA = "check string, column string, failures bigint, passed boolean"


class QualityGateError(RuntimeError):
    """Raised when any check of a gate fails; names the failed checks."""


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, column: str):
    c = F.col(f"`{column}`")
    return (c.isNull() | F.isnan(c)) if _is_float(df, column) else c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts for floating columns), largest first.

    One aggregation pass computes every column's count; the one-row result is
    turned into one row per column inside Spark.
    """
    cols = df.columns
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("order"), F.lit(c).alias("column_name"),
                 F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("r")).select("r.*")
    w = Window.orderBy(F.col("nulls").desc(), F.col("order").asc())
    return rows.withColumn("position", F.row_number().over(w)).select("column_name", "nulls", "position")


def duplicate_key_profile(df: DataFrame, key: str = "track_id") -> DataFrame:
    """Surplus rows per key (nulls one group), distinct non-null keys, repeated keys."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"))


def duplicate_sample(df: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows, in key order, among rows whose key repeats (nulls equal).

    Key groups are counted by aggregation and joined back null-safely, so a
    large repeated group is never gathered into one window partition.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(counts[k]) for k in keys])
    repeated = df.join(counts, cond, "left_semi")
    rest = [c for c in df.columns if c not in keys]
    order = asc_last(keys) + asc_last(rest)
    top = repeated.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w)).select("position", *df.columns)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (nulls equal) and the surplus."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"))


CATALOG_KEY = ["track_id", "track_genre", "artists", "album_name"]


def duplicate_rate_check(df: DataFrame, keys: list[str] = CATALOG_KEY,
                         max_rate: float = 0.01) -> DataFrame:
    """Gate on duplicates: surplus rows on ``keys`` over all rows must stay <= max_rate.

    duplicated_rows counts every row of a repeated group; the rate uses the
    surplus (group size minus one).
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
        .alias("duplicated_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))
    rate = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(
        F.col("surplus_rows").cast("double") / F.col("total_rows"))
    return (totals.withColumn("duplicate_rate", rate)
            .withColumn("passed", F.col("duplicate_rate") <= F.lit(max_rate)))


def columns_exist_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per required column: whether the table has it (names compared exactly)."""
    spark = df.sparkSession
    present = set(df.columns)
    rows = [(c, c in present, c in present) for c in columns]
    return spark.createDataFrame(rows, "column_name string, present boolean, passed boolean")


def row_count_check(df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Rows of the table and whether there are at least ``min_rows``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "passed", F.col("rows") >= F.lit(min_rows))


def not_null_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null rows per required column, in one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"),
                 (F.col(f"n{i}") == 0).alias("passed")) for i, c in enumerate(columns)])).alias("r")
    ).select("r.*")


def unique_check(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def accepted_values_check(df: DataFrame, accepted: dict[str, list[str]]) -> DataFrame:
    """Distinct non-null values outside each column's accepted list, with row counts."""
    frames = [
        df.where(F.col(c).isNotNull() & ~F.col(c).isin(values))
          .groupBy(F.lit(c).alias("column_name"), F.col(c).alias("value"))
          .agg(F.count(F.lit(1)).alias("rows"))
        for c, values in accepted.items()]
    return _union_all(frames)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row (exact match)."""
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(keys, on=key, how="left_anti")


def relationships_check(child: DataFrame, parents: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (key, parent): child rows whose non-null key is missing from the parent.

    Child rows are first counted per key (map-side combined), so the anti
    join sees one row per distinct key: a key holding a large share of the
    child's rows never crowds a join partition.
    """
    frames = []
    for key, name, parent in parents:
        counts = (child.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("_rows")))
        keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
        orphans = counts.join(keys, on=key, how="left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("failures"))
                      .select(F.lit(key).alias("column_name"), F.lit(name).alias("parent"), "failures",
                              (F.col("failures") == 0).alias("passed")))
    return _union_all(frames)


def load_reconciliation(spark: SparkSession, source_rows: int, loaded_rows: int) -> DataFrame:
    """Source and loaded rows of a load, their difference and whether they match."""
    return spark.createDataFrame(
        [(source_rows, loaded_rows, loaded_rows - source_rows, loaded_rows == source_rows)],
        "source_rows bigint, loaded_rows bigint, difference bigint, passed boolean")


def cleaning_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw, kept and removed rows, and the kept column names in order."""
    kept = clean.agg(F.count(F.lit(1))).scalar()
    columns = F.array(*[F.lit(c) for c in clean.columns])
    return (raw.agg(F.count(F.lit(1)).alias("raw_rows"))
            .select("raw_rows", kept.alias("kept_rows"))
            .select("raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"),
                    columns.alias("kept_columns")))


# ---------------------------------------------------------------------------
# Suites


CATALOG_REQUIRED_COLUMNS = ["track_id", "track_name", "artists"]


def validate_clean_catalog(clean: DataFrame, max_rate: float = 0.01) -> DataFrame:
    """The catalog expectations: row count, three columns present, three not null, duplicates.

    Nine rows (check, column, failures, passed); every check is evaluated
    before any decision.
    """
    spark = clean.sparkSession
    present = set(clean.columns)
    exists = spark.createDataFrame(
        [("columns_exist", c, 0 if c in present else 1, c in present) for c in CATALOG_REQUIRED_COLUMNS],
        CHECK_SCHEMA)
    checked = [c for c in CATALOG_REQUIRED_COLUMNS if c in present]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in checked]
    counts = clean.agg(*aggs)
    structs = [F.struct(F.lit("row_count").alias("check"), F.lit(None).cast("string").alias("column"),
                        F.when(F.col("rows") >= 1, 0).otherwise(1).cast("long").alias("failures"),
                        (F.col("rows") >= 1).alias("passed"))]
    structs += [F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column"),
                         F.col(f"null_{c}").alias("failures"), (F.col(f"null_{c}") == 0).alias("passed"))
                for c in checked]
    structs += [F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column"),
                         F.lit(1).cast("long").alias("failures"), F.lit(False).alias("passed"))
                for c in CATALOG_REQUIRED_COLUMNS if c not in present]
    basic = counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    dup = duplicate_rate_check(clean, CATALOG_KEY, max_rate).select(
        F.lit("duplicate_rate").alias("check"), F.lit(None).cast("string").alias("column"),
        F.col("surplus_rows").alias("failures"), "passed")
    return _union_all([basic.select(exists.columns), exists, dup])


def star_schema_tests(dim_users: DataFrame, dim_tracks: DataFrame, fact: DataFrame) -> DataFrame:
    """The 24 model tests on the user, track and fact tables.

    not_null counts null rows; unique counts non-null values occurring more
    than once; accepted_values counts distinct non-null values outside the
    list; relationships counts fact rows whose non-null key has no parent.
    """
    def with_model(df: DataFrame, model: str, test: str) -> DataFrame:
        return df.select(F.lit(model).alias("model"), F.lit(test).alias("test"),
                         "column_name", "failures", "passed")

    def unique(df: DataFrame, model: str, column: str) -> DataFrame:
        return (unique_check(df.select(column), column).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(model).alias("model"), F.lit("unique").alias("test"),
                        F.lit(column).alias("column_name"), "failures",
                        (F.col("failures") == 0).alias("passed")))

    def accepted(df: DataFrame, model: str, column: str, values: list[str]) -> DataFrame:
        return (df.select(F.count_distinct(F.when(~F.col(column).isin(values), F.col(column)))
                          .alias("failures"))
                .select(F.lit(model).alias("model"), F.lit("accepted_values").alias("test"),
                        F.lit(column).alias("column_name"), "failures",
                        (F.col("failures") == 0).alias("passed")))

    frames = [
        with_model(not_null_check(dim_users, ["user_id", "subscription_type"]), "dim_users", "not_null"),
        unique(dim_users, "dim_users", "user_id"),
        accepted(dim_users, "dim_users", "subscription_type", schemas.ACCEPTED_TIERS),
        with_model(not_null_check(dim_tracks, ["track_id", "track_name", "artists", "explicit"]),
                   "dim_tracks", "not_null"),
        unique(dim_tracks, "dim_tracks", "track_id"),
        with_model(not_null_check(fact, schemas.FACT_COLUMNS), "fct_streams", "not_null"),
        unique(fact, "fct_streams", "event_id"),
        accepted(fact, "fct_streams", "subscription_type", schemas.ACCEPTED_TIERS),
        accepted(fact, "fct_streams", "device_type", schemas.ACCEPTED_DEVICES),
        relationships_check(fact, [("user_id", "dim_users", dim_users),
                                   ("track_id", "dim_tracks", dim_tracks)])
        .select(F.lit("fct_streams").alias("model"), F.lit("relationships").alias("test"),
                "column_name", "failures", "passed"),
    ]
    return _union_all(frames).withColumnRenamed("column_name", "column")


def quality_gate(suites: dict[str, DataFrame]) -> DataFrame:
    """Totals per suite: checks, passed, failed, success."""
    frames = [df.select(F.lit(name).alias("suite"), "passed") for name, df in suites.items()]
    return (_union_all(frames).groupBy("suite").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"))
        .withColumn("success", F.col("failed_checks") == 0))


def failed_checks(suites: dict[str, DataFrame]) -> list[str]:
    """Names of the failed checks of every suite (a few rows reach the Spark driver)."""
    names = []
    for suite, df in suites.items():
        label_cols = [c for c in ("model", "check", "test", "column") if c in df.columns]
        for row in df.where(~F.col("passed")).select(*label_cols).collect():
            names.append(suite + ":" + "/".join(str(row[c]) for c in label_cols if row[c] is not None))
    return names


def enforce_gate(suites: dict[str, DataFrame]) -> None:
    """Evaluate every check of every suite, then raise if any failed."""
    failed = failed_checks(suites)
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(sorted(failed)))
