"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.workspace import fresh_dir


def pick(df: DataFrame, **wanted: str) -> DataFrame:
    """Columns by exact name (``new="old"``), whatever else the table holds.

    Columns are found by position, so further columns whose names differ only
    in case, or repeat, do no harm.
    """
    at = {}
    for i, name in enumerate(df.columns):
        at.setdefault(name, i)
    plain = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return plain.select(*[F.col(f"_{at[old]}").alias(new) for new, old in wanted.items()])


class Renamed:
    """A table under column names that cannot clash, with its text in ``text``.

    ``restore`` gives rows of that shape their own columns back.
    """

    def __init__(self, docs: DataFrame, text: str = "text"):
        self._names = docs.columns
        self._order = ["text" if i == docs.columns.index(text) else f"_{i}" for i in range(len(docs.columns))]
        self.rows = docs.toDF(*self._order)

    def restore(self, rows: DataFrame) -> DataFrame:
        """The original columns of the given rows."""
        return rows.select(*self._order).toDF(*self._names)


def numbered(rows: DataFrame) -> DataFrame:
    """The rows with a number each in ``row``, kept in the shared folder.

    Numbers follow from how Spark cuts the input, which may change from one
    reading to the next, so they hold only for rows that are stored with them.
    """
    path = fresh_dir(rows.sparkSession, "numbered")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and whole texts of the documents table; a missing text is empty."""
    table = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pick(table, doc_id="doc_id", text="text").withColumn("text", whole("text"))


def whole(column: str | Column) -> Column:
    """The text itself, with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the value written as text, modulo ``divisor`` (a missing value counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Runs of texts that hold about ``limit`` characters each, at least one text a run."""
    run: list[str] = []
    held = 0
    for text in texts:
        if run and held + len(text) > limit:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run
