"""Reading the delivered semicolon-separated files.

Every file starts with a header line. The order of its columns is the file's
own, so each file is bound by its header, never by position. Every column is
read as text; numbers are parsed later (:mod:`matchday.sources.conform`). A
comma inside a value is ordinary text here, since only the semicolon separates.

Hand-edited files have lines with a field too few or too many, whose values
would land in the wrong columns. Such lines are told by their number of fields
and carried along with their text, so that the load can quarantine them.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.schemas import TOO_FEW_FIELDS, TOO_MANY_FIELDS

#: Columns that lines are read with: the text, and what is wrong with its number of fields.
LINE, FAULT = "delivered_line", "line_fault"


def _files_by_header(spark: SparkSession, path: str, names: list[str], sep: str) -> dict[str, list[str]]:
    """The files at ``path`` under each header line that holds all ``names``."""
    lines = spark.read.text(path)
    is_header = F.size(F.array_except(F.array(*map(F.lit, names)), F.split("value", f"[{sep}]"))) == 0
    found = lines.select("value", F.input_file_name().alias("file")).where(is_header).groupBy("value").agg(F.collect_set("file").alias("files"))
    headers = {row.value: row.files for row in found.collect()}
    without = set(lines.inputFiles()) - {file for files in headers.values() for file in files}
    if without:
        raise ValueError(f"no header with {names} in {sorted(without)[:3]}")
    return {header: [unquote(file) for file in files] for header, files in headers.items()}


def _fields(line: Column, header: list[str], sep: str, quoted: bool) -> Column:
    """The fields of a line as a struct named by the header."""
    if quoted:
        # Spark takes text equal to nullValue for NULL, which by default is also the empty text.
        options = {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0001"}
        return F.from_csv(line, ", ".join(f"`{name}` string" for name in header), options)
    values = F.split(line, re.escape(sep), -1)
    return F.struct(*[F.get(values, F.lit(i)).alias(name) for i, name in enumerate(header)])


def read_delivery(spark: SparkSession, path: str, table: str, quoted: bool = False, sep: str = ";", with_lines: bool = False) -> DataFrame:
    """The delivered file or files of ``table``, with the columns that its header should have.

    Plain files have no quoting, and an empty field is empty text. In ``quoted``
    files a value may stand in double quotes; an empty field is then NULL, and
    a quoted empty one is empty text. Empty lines are passed over. A file
    without a full header raises ``ValueError``. The headers are found by one
    more pass over the files.

    A line with more or fewer fields than its header raises an error. With
    ``with_lines`` it is kept without values instead, and each row has its text
    and what is wrong with it, which a checked load puts into its quarantine.
    """
    names = schemas.FILE_SCHEMAS[table].fieldNames()
    frames = []
    for header, files in _files_by_header(spark, path, names, sep).items():
        columns = header.split(sep)
        line = F.col("value")
        separators = F.regexp_replace(line, '"(?:[^"]|"")*"', "") if quoted else line
        count = F.size(F.split(separators, re.escape(sep), -1))
        fault = F.when(count < len(columns), TOO_FEW_FIELDS).when(count > len(columns), TOO_MANY_FIELDS)
        rows = spark.read.text(files).where((line != header) & (line != "")).select(line.alias(LINE), fault.alias(FAULT), _fields(line, columns, sep, quoted).alias("own"))
        if with_lines:
            values = [F.when(F.col(FAULT).isNull(), F.col("own")[name]).alias(name) for name in names]
            frames.append(rows.select(*values, LINE, FAULT))
        else:
            broken = F.raise_error(F.concat(F.col(FAULT), F.lit(": "), F.col(LINE))).cast("string")
            frames.append(rows.select(*[F.when(F.col(FAULT).isNull(), F.col("own")[name]).otherwise(broken).alias(name) for name in names]))
    return reduce(DataFrame.unionByName, frames)
