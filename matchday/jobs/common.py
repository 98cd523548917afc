"""Shared plumbing of the jobs: reading a delivery and opening a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday import schemas
from matchday.sources.conform import typed
from matchday.sources.tables import read_table
from matchday.sources.warehouse import Warehouse
from matchday.workspace import fresh_dir


class Delivered:
    """The six delivered tables under one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        """The table exactly as delivered (text for the three file tables)."""
        return read_table(self.spark, self.source_dir, name)

    def typed(self, name: str) -> DataFrame:
        """The table bound by header name in its stored types; unreadable numbers are NULL."""
        df = self.raw(name)
        if name in schemas.FILE_COLUMNS:
            return typed(df, name)
        return df


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """An empty warehouse in a new folder of the session's shared folder."""
    return Warehouse(spark, fresh_dir(spark, label))
