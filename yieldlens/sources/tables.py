"""Reading the source tables.

`Sources` is a lazy bundle of the eight source DataFrames under one folder.
Each table is read with its declared schema (never inferred) and only the
columns a plan selects reach the Parquet scan. Date predicates written against
the raw ``date`` column are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table by name with its declared schema.

    The physical columns are selected by name and cast to the declared types,
    so extra columns are ignored and a narrower physical type is widened. A
    missing column is an error, as its rows would silently drop out of sums.
    """
    schema = SOURCE_SCHEMAS[name]
    path = location if location.endswith(f".{fmt}") else os.path.join(location, f"{name}.{fmt}")
    raw = spark.read.format(fmt).load(path)
    missing = [name for name in schema.fieldNames() if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields])


class Sources:
    """The source tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.location, name, self.fmt)

    @cached_property
    def bid_responses(self) -> DataFrame:
        return self.table("bid_responses")

    @cached_property
    def partner_ledger(self) -> DataFrame:
        return self.table("partner_ledger")

    @cached_property
    def enriched_responses(self) -> DataFrame:
        return self.table("enriched_responses")

    @cached_property
    def demand_daily(self) -> DataFrame:
        return self.table("demand_daily")

    @cached_property
    def bidder_lookup(self) -> DataFrame:
        return self.table("bidder_lookup")

    @cached_property
    def channel_rules(self) -> DataFrame:
        return self.table("channel_rules")

    @cached_property
    def product_rules(self) -> DataFrame:
        return self.table("product_rules")

    @cached_property
    def line_rules(self) -> DataFrame:
        return self.table("line_rules")

    def version(self) -> str:
        """A short text that changes whenever a file of the source tables is added, removed or written anew."""
        paths = [os.path.join(self.location, f"{name}.{self.fmt}") for name in SOURCE_SCHEMAS]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        return files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]

    def restricted(self, predicate_by_table: dict[str, object]) -> "Sources":
        """A copy whose fact tables are filtered, e.g. to rows ingested before a cut-off.

        Restrictions of a restricted copy add up.
        """
        return _FilteredSources(self, predicate_by_table)


class _FilteredSources(Sources):
    def __init__(self, base: Sources, predicate_by_table: dict[str, object]):
        super().__init__(base.spark, base.location, base.fmt)
        self._base = base
        self._predicates = predicate_by_table

    def table(self, name: str) -> DataFrame:
        df = self._base.table(name)
        pred = self._predicates.get(name)
        return df.filter(pred) if pred is not None else df
