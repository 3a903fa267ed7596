"""Daily figures per deal, kept in a stored table that follows the ledger as a stream.

Only files that are new to the stream are read. Each batch is reduced to a row
per date and deal, written to a folder of its own and then entered in a log.
Readers add up the folders in the log. A batch that Spark repeats after a stop is
entered once, so nothing is lost or counted twice. As sums don't depend on the
order of rows, late rows simply add to their own date. From time to time all
folders are merged into one.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from yieldlens.functions.cleaning import money
from yieldlens.sources.schemas import columns_schema
from yieldlens.sources.snapshots import path_exists, read_parquet

KEYS = ["date", "deal_name"]
SUMS = ["rows", "revenue", "impressions", "bids"]
DAY_SCHEMA = StructType([*columns_schema("date date, deal_name string, rows bigint").fields, StructField("revenue", DecimalType(38, 6)),
                         *columns_schema("impressions bigint, bids bigint").fields])
#: ``merged`` folders hold everything up to their batch, others only that batch.
LOG_SCHEMA = columns_schema("batch bigint, folder string, merged boolean")
#: Batches after which the folders are merged.
MERGE_AFTER = 50


def summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEYS).agg(*[F.sum(c).cast(DAY_SCHEMA[c].dataType).alias(c) for c in SUMS])


def day_figures(ledger: DataFrame) -> DataFrame:
    """A row per date and deal name of some ledger rows; sums of NULLs only are NULL."""
    return summed(ledger.select(*KEYS, F.lit(1).alias("rows"), "revenue", F.col("total_impressions").alias("impressions"),
                                F.col("total_response_bids").alias("bids")))


def logged(spark: SparkSession, store: str) -> list:
    """One log entry per batch and kind; an entry is made only when its folder is finished."""
    if not path_exists(spark, f"{store}/log"):
        return []
    return read_parquet(spark, f"{store}/log", LOG_SCHEMA).groupBy("batch", "merged").agg(F.min("folder").alias("folder")).collect()


def current_folders(entries: list) -> list[str]:
    """The last merged folder and those of the batches after it."""
    last = max((e for e in entries if e.merged), key=lambda e: e.batch, default=None)
    later = [e.folder for e in entries if not e.merged and (last is None or e.batch > last.batch)]
    return later if last is None else [last.folder, *later]


def stored_parts(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], DAY_SCHEMA)
    return spark.read.schema(DAY_SCHEMA).parquet(*[f"{store}/{folder}" for folder in folders])


def add_batch(ledger: DataFrame, batch: int, store: str, merge_after: int = MERGE_AFTER) -> None:
    """Add a batch of ledger rows to the table, unless it is there already."""
    spark = ledger.sparkSession

    def keep(figures: DataFrame, merged: bool) -> None:
        folder = f"days-{uuid.uuid4().hex}"
        figures.write.parquet(f"{store}/{folder}")
        spark.createDataFrame([(batch, folder, merged)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")

    if not any(e.batch == batch and not e.merged for e in logged(spark, store)):
        keep(day_figures(ledger), merged=False)
    folders = current_folders(logged(spark, store))
    if len(folders) > merge_after:
        keep(summed(stored_parts(spark, store, folders)), merged=True)


def follow_ledger(spark: SparkSession, ledger: str, store: str, files_per_batch: int = 1000, merge_after: int = MERGE_AFTER) -> None:
    """Bring the table under ``store`` up to date with all files of the ledger, a Parquet file or folder, and stop.

    The stream's progress is kept beside the table. Files must not change once written.
    """
    # A stream takes a single file, too, if its path is a pattern.
    pattern = f"{ledger[:-1]}[{ledger[-1]}]"
    rows = spark.readStream.schema(spark.read.parquet(ledger).schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    query = rows.writeStream.foreachBatch(partial(add_batch, store=store, merge_after=merge_after)).option(
        "checkpointLocation", f"{store}/progress").trigger(availableNow=True).start()
    query.awaitTermination()


def deal_days(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: exact sums per date and deal name, NULL where all values are."""
    return summed(stored_parts(spark, store, current_folders(logged(spark, store))))


def shown_days(days: DataFrame) -> DataFrame:
    """The table with revenue in cents and 0 in place of absent sums."""
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("impressions", "bids")]
    return days.select(*KEYS, "rows", money(F.coalesce("revenue", F.lit(0))).alias("revenue"), *counts)
