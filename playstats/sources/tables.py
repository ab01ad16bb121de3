"""Reading inputs and writing datasets and tables.

Reads enforce a declared schema; writes replace their target and never
append a second copy. Row counts of loads are taken with ``observe`` on the
write itself, so the source is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


class LoadMismatch(RuntimeError):
    """A loaded table does not hold as many rows as its source."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset; a missing path is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no dataset at {path}")
    return spark.read.parquet(path)


def enforce_schema(df: DataFrame, schema: T.StructType, extra: str = "drop") -> DataFrame:
    """Select the declared columns with their declared types.

    A missing column is an error. A column stored with another type is cast
    when the cast is lossless for the declared type (integers to a wider
    integer, timestamps with and without zone, numbers to double); anything
    else is an error. ``extra="keep"`` passes undeclared columns through
    after the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"missing column {field.name!r}")
        have = present[field.name]
        if have == field.dataType:
            out.append(F.col(field.name))
        elif _safe_cast(have, field.dataType):
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"column {field.name!r} is {have.simpleString()}, declared {field.dataType.simpleString()}")
    if extra == "keep":
        declared = {f.name for f in schema.fields}
        out += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*out)


def _safe_cast(have: T.DataType, want: T.DataType) -> bool:
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(want, T.LongType) and isinstance(have, integral):
        return True
    if isinstance(want, T.DoubleType) and isinstance(have, integral + (T.FloatType, T.DecimalType)):
        return True
    if isinstance(want, (T.TimestampNTZType, T.TimestampType)) and isinstance(
            have, (T.TimestampNTZType, T.TimestampType)):
        return True
    return False


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               extra: str = "drop") -> DataFrame:
    """Read a Parquet table, enforcing a declared schema when given."""
    df = scan_parquet(spark, path)
    return enforce_schema(df, schema, extra) if schema is not None else df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` (parent folders are created)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass
class LoadResult:
    table: str
    source_rows: int
    loaded_rows: int

    @property
    def matched(self) -> bool:
        return self.source_rows == self.loaded_rows


def publish_table(df: DataFrame, name: str, path: str,
                  partition_by: list[str] | None = None) -> int:
    """Create or replace a table stored at ``path``; returns the rows written.

    The row count is observed during the write instead of a second scan.
    """
    observation = Observation(f"write_{name}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return int(observation.get["rows"])


def load_bronze(df: DataFrame, name: str, path: str, strict: bool = True) -> LoadResult:
    """Create or replace a bronze table and reconcile its rows with the source.

    The source count comes from the write; the loaded count from reading the
    table back. A mismatch raises after the counts are known.
    """
    spark = df.sparkSession
    source_rows = publish_table(df, name, path)
    loaded_rows = spark.table(name).count()
    result = LoadResult(name, source_rows, loaded_rows)
    if strict and not result.matched:
        raise LoadMismatch(f"{name}: {source_rows} source rows, {loaded_rows} loaded")
    return result


def load_result_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    """One row: source_rows, loaded_rows, matched."""
    return spark.createDataFrame(
        [(result.source_rows, result.loaded_rows, result.matched)],
        "source_rows bigint, loaded_rows bigint, matched boolean")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a named table or view."""
    return spark.table(name)


def land_raw(spark: SparkSession, source: str, dest: str, fmt: str = "parquet", table: str | None = None) -> int:
    """Store a delivered dataset unchanged as raw Parquet, replacing an earlier copy.

    With ``table``, the copy at ``dest`` also becomes the current one under
    that name. Returns the number of rows landed. A missing source is an error.
    """
    if not path_exists(spark, source):
        raise FileNotFoundError(f"no source at {source}")
    df = spark.read.format(fmt).load(source)
    if table:
        return publish_table(df, table, dest)
    observation = Observation("land_raw")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(dest)
    return int(observation.get["rows"])
