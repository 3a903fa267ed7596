"""Sinks and reloads: stored marts, CSV snapshots, dated snapshots and partition refreshes.

Everything is written with Spark's DataFrameWriter to a shared folder, so a
lost executor only repeats its tasks and a re-run replaces what an
interrupted run left. Reads always pass a declared schema.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from yieldlens.session import materialize
from yieldlens.sources.schemas import columns_schema

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if Spark can list the path (used for optional snapshots)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, columns in the DataFrame's order, replacing the previous snapshot.

    CSV has one empty spelling, so NULL and '' both read back as NULL.
    """
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").option("nullValue", "")
    writer.csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType, optional: bool = False) -> DataFrame:
    """Typed reload of a CSV snapshot: every column is read as text, then cast by name.

    A count column missing from the file reads as 0; other missing columns
    are NULL. A missing optional snapshot is an empty DataFrame.
    """
    if optional and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            default = F.lit(0) if isinstance(f.dataType, LongType) else F.lit(None)
            cols.append(default.cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, LongType):
            cols.append(F.coalesce(c.try_cast("double").cast("long"), F.lit(0).cast("long")).alias(f.name))
        elif isinstance(f.dataType, DoubleType):
            cols.append(c.try_cast("double").alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.to_date(c).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


RELEASES = "releases"
RELEASE_SCHEMA = columns_schema("number bigint, folder string, as_of date")


def newest_release(spark: SparkSession, root: str) -> Row | None:
    """The last release under ``root``: its number, the folder readers should take, and its date."""
    path = f"{root}/{RELEASES}"
    return read_parquet(spark, path, RELEASE_SCHEMA).orderBy(F.desc("number")).first() if path_exists(spark, path) else None


def release(spark: SparkSession, root: str, folder: str, as_of: dt.date) -> None:
    """Make a finished folder under ``root`` the one that readers take.

    A release is one small file that is added and never changed. A run that is
    stopped at any step, this one included, leaves the release before it as it was.
    """
    last = newest_release(spark, root)
    row = (last["number"] + 1 if last else 1, folder, as_of)
    spark.createDataFrame([row], RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{RELEASES}")


def write_dated_snapshot(df: DataFrame, root: str, snapshot_date: dt.date) -> None:
    """Store ``df`` as the dated copy of ``snapshot_date`` and as the current copy; older dated copies stay."""
    dated = df.withColumn("snapshot_date", F.lit(snapshot_date))
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(f"{root}/history"))
    folder = f"current-{uuid.uuid4().hex}"
    dated.write.parquet(f"{root}/{folder}")
    release(df.sparkSession, root, folder, snapshot_date)


def read_latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current copy if present, else the dated copy with the greatest snapshot date, else an error."""
    current = newest_release(spark, root)
    if current:
        return read_parquet(spark, f"{root}/{current['folder']}", schema)
    if path_exists(spark, f"{root}/history"):
        hist = read_parquet(spark, f"{root}/history", schema)
        latest = hist.agg(F.max("snapshot_date")).collect()[0][0]
        if latest is not None:
            return hist.filter(F.col("snapshot_date") == F.lit(latest))
    raise FileNotFoundError(f"no snapshot under {root}")


def refresh_partitions(df: DataFrame, path: str, column: str, values: Iterable[object]) -> None:
    """Replace the partitions ``values`` of a table partitioned by ``column`` with ``df``'s rows.

    ``df`` must hold only rows of those partitions. Partitions that ``df`` has
    no rows for are replaced by an empty partition, so a refreshed value never
    keeps stale rows; other partitions are untouched. Re-running after an
    interruption gives the same table.
    """
    values = sorted(set(values))
    df = materialize(df)
    present = {r[0] for r in df.select(column).distinct().collect()}
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    empty = df.limit(0).drop(column)
    for v in values:
        if v not in present:
            name = v.isoformat() if hasattr(v, "isoformat") else v
            empty.write.mode("overwrite").parquet(f"{path}/{column}={name}")
