"""CSV files for people: one dataset per view, in display order, with every value as text.

A view of up to ``ROWS_PER_FILE`` rows is one file. A larger one is several
files of consecutive rows, each with the header, so that no task writes it all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.sources.snapshots import CSV_OPTIONS

ROWS_PER_FILE = 1_000_000


def write_export(df: DataFrame, folder: str, order: Sequence[Column], most_rows: int = ROWS_PER_FILE) -> None:
    """Write ``df`` sorted by ``order`` as UTF-8 CSV with a header, also without rows; replaces what is there.

    ``most_rows`` is the most that ``df`` can have; it sets the number of files.
    """
    files = -(-most_rows // ROWS_PER_FILE) or 1
    rows = df.repartition(1) if files == 1 else df.repartitionByRange(files, *order)
    (rows.sortWithinPartitions(*order).write.mode("overwrite").options(**CSV_OPTIONS).option("lineSep", "\n")
     .option("emptyValue", "").option("nullValue", "").csv(folder))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of an export, every field as text and blank ones as ''."""
    raw = spark.read.options(**CSV_OPTIONS).csv(folder)
    return raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
