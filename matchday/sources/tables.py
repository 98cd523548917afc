"""Reading the delivered tables.

Each input table is one Parquet dataset under a source directory. The
delivered tournaments, teams and stadiums are text, as in their files; the
players, matches and goals feeds are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The delivered table ``name`` under ``source_dir``, exactly as delivered."""
    return spark.read.parquet(table_path(source_dir, name))
