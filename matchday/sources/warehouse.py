"""A directory of Parquet tables whose changes readers see all at once.

Spark's Parquet writer cannot delete rows, overwrite a table that the same job
reads, or publish two tables together, and no table format with transactions is
assumed. So data files are never changed. Every write goes to a folder of its
own, and a small numbered file in ``_commits`` names the folders that make up
each table from then on::

    <root>/goals/5f0c.../status=accepted/part-*.parquet      (a checked delivery,
    <root>/goals/5f0c.../status=rejected/part-*.parquet       written in one pass)
    <root>/player_statistics/9ab1.../part=7/part-*.parquet   (one part of a mart)
    <root>/_commits/000000012.json

Hence

* tables written in one :meth:`Warehouse.change` turn up together, and a job
  that fails leaves everything as it was;
* a table kept in parts is replaced part by part;
* a stream's batch is recorded in the commit that stores it, so a batch that is
  run again stores nothing twice;
* a writer that finds its number taken applies its change to the newer commit.

All file-system calls go through Hadoop's API, so the root may be on HDFS, an
object store or a local disk.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import import_module

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas
from matchday.operators.rows import row_hash

_COMMITS = "_commits"
STATUS = "status"
ACCEPTED, REJECTED, WITHDRAWN = "accepted", "rejected", "withdrawn"
PART = "part"
#: Parts of a table that is replaced part by part, dealt by a hash of its key.
PARTS = 16
#: Data files are merged into files of about this size.
FILE_BYTES = 256 << 20
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Folders written by this process and no longer in use, with the time they were replaced.
_OUTDATED: dict[str, float] = {}
_WRITTEN: set[str] = set()


class KeyViolation(Exception):
    """An insert would break a declared key."""


class TableExists(Exception):
    """A table that must be created fresh is already stored."""


def part_of(key: str) -> Column:
    """The part that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def _batch(segment: str) -> tuple[str, int]:
    """A segment's series and number: batches of a stream are numbered upwards."""
    series, _, number = segment.rpartition("-")
    return (series, int(number)) if series and number.isdigit() else (segment, 0)


class Change:
    """Writes to one or more tables that are committed together."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.steps: list[Callable[[dict], None]] = []
        self.tables: set[str] = set()

    def _step(self, name: str, step: Callable[[dict], None]) -> None:
        self.tables.add(name)
        self.steps.append(lambda state: step(state["tables"].setdefault(name, {part: [] for part in (ACCEPTED, REJECTED, WITHDRAWN)})))

    def replace(self, name: str, df: DataFrame, sort_key: str | None = None, part_key: str | None = None, parts: list[int] | None = None) -> DataFrame:
        """Swap a table's rows for ``df`` and return them as written.

        With ``part_key`` the table is kept in parts, and with ``parts`` only
        these are replaced; ``df`` must hold no rows of others. Rows that have
        their part already stay in their tasks.
        """
        if part_key and PART not in df.columns:
            df = df.withColumn(PART, part_of(part_key)).repartition(PART)
        folders = self.warehouse._write(name, df, sort_key, PART if part_key else None)
        gone = None if parts is None else {f"{PART}={part}" for part in parts}

        def step(table: dict) -> None:
            kept = [] if gone is None else [f for f in table[ACCEPTED] if f.rsplit("/", 1)[1] not in gone]
            table.update({ACCEPTED: kept + folders, WITHDRAWN: []})

        self._step(name, step)
        return self.warehouse._read(folders, schemas.STORED_SCHEMAS.get(name) or df.drop(PART).schema)

    def append(self, name: str, df: DataFrame, segment: str | None = None, split: bool = False) -> dict[str, list[str]]:
        """Add rows to a table; with ``split``, a ``status`` column tells accepted, rejected and withdrawn rows apart.

        Returns the folders written for each status.
        """
        folders = self.warehouse._write(name, df, None, STATUS if split else None)
        found = {part: [f for f in folders if f.endswith(f"{STATUS}={part}")] for part in (ACCEPTED, REJECTED, WITHDRAWN)} if split else {ACCEPTED: folders}
        self._step(name, lambda table: table.update({part: table[part] + new for part, new in found.items()}))
        if segment:
            series, number = _batch(segment)
            self.steps.append(lambda state: state["batches"].update({f"{name}|{series}": number}))
        return found

    def note(self, name: str, value) -> None:
        """Remember a value, computed from the state of all tables as committed, under a name."""
        self.steps.append(lambda state: state["notes"].update({name: value(state)}))


class Warehouse:
    """The stored base tables, marts, snapshot and quarantine under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- files -------------------------------------------------------------
    def _at(self, path: str):
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath

    def _names(self, folder: str) -> list[str]:
        fs, hpath = self._at(folder)
        return sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def data_files(self, name: str) -> list[tuple[str, int]]:
        """Path and size of all data files kept for a table, outdated copies included."""
        found = []
        for pattern in (f"{name}/*/part-*", f"{name}/*/*/part-*"):
            fs, hpath = self._at(pattern)
            found += [(st.getPath().toString(), st.getLen()) for st in fs.globStatus(hpath) or [] if st.isFile()]
        return found

    def _newest(self) -> tuple[int, dict]:
        """Number and content of the newest commit."""
        numbers = [int(name[:-5]) for name in self._names(_COMMITS) if name.endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return 0, {"tables": {}, "batches": {}, "views": {}, "notes": {}}
        name = next(n for n in self._names(_COMMITS) if n.endswith(".json") and n[:-5].isdigit() and int(n[:-5]) == max(numbers))
        fs, hpath = self._at(f"{_COMMITS}/{name}")
        stream = fs.open(hpath)
        try:
            return max(numbers), json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _committed(self, number: int, state: dict) -> bool:
        """Write a commit under its number, unless another writer has taken it."""
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        fs, draft = self._at(f"{_COMMITS}/.{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(json.dumps(state).encode())
        stream.close()
        _, final = self._at(f"{_COMMITS}/{number:09d}.json")
        options = sc._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.NONE
        try:
            hadoop.FileContext.getFileContext(fs.makeQualified(final).toUri(), sc._jsc.hadoopConfiguration()).rename(fs.makeQualified(draft), fs.makeQualified(final), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            fs.delete(draft, False)
            return False
        return True

    def _write(self, name: str, df: DataFrame, sort_key: str | None, by: str | None) -> list[str]:
        """Write rows to a new folder; returns the folders that hold files, one for each value of ``by``."""
        folder = f"{name}/{uuid.uuid4().hex}"
        if name in schemas.BASE_TABLES and schemas.ROW_HASH not in df.columns:
            df = df.withColumn(schemas.ROW_HASH, row_hash(schemas.STORED_SCHEMAS[name].fieldNames()))
        writer = (df.sortWithinPartitions(*filter(None, [by, sort_key])) if sort_key else df).write.mode("errorifexists")
        if sort_key:  # lets a lookup by key skip row groups
            writer = writer.option(f"parquet.bloom.filter.enabled#{sort_key}", "true")
        with self._unsorted_splits():
            (writer.partitionBy(by) if by else writer).parquet(f"{self.root}/{folder}")
        _WRITTEN.add(f"{self.root}/{folder}")
        return [f"{folder}/{child}" for child in self._names(folder) if child.startswith(f"{by}=")] if by else [folder]

    @contextmanager
    def _unsorted_splits(self) -> Iterator[None]:
        """Within the block, tasks that write several folders keep a file open in each, instead of sorting all their rows by folder."""
        conf = self.spark.conf
        before = conf.get(_OPEN_FILES, None)
        conf.set(_OPEN_FILES, str(PARTS))
        try:
            yield
        finally:
            conf.unset(_OPEN_FILES) if before is None else conf.set(_OPEN_FILES, before)

    # -- changes -----------------------------------------------------------
    @contextmanager
    def change(self) -> Iterator[Change]:
        """Writes within the block are committed together at its end; an error leaves every table as it was."""
        change = Change(self)
        yield change
        self._commit(change.steps, change.tables)

    def _commit(self, steps: list[Callable[[dict], None]], tables: set[str]) -> None:
        while True:
            number, state = self._newest()
            before = _folders(state)
            for step in steps:
                step(state)
            for view in state["views"].values():
                if view["table"] in tables and view["table"] in state["tables"] or "rows" not in view and view["table"] in state["tables"]:
                    module, function = view["report"].split(":")
                    report = getattr(import_module(module), function)(self._scan(state, view["table"]))
                    view["rows"] = self._write("_views", report, None, None)[0]
                    view["changed"] = number + 1
            if self._committed(number + 1, state):
                break
        now = time.time()
        _OUTDATED.update({f"{self.root}/{folder}": now for folder in before - _folders(state)})
        self._point_views(state, number + 1)

    # -- reading -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self._newest()[1]["tables"]

    def _read(self, folders: list[str], schema: T.StructType | None) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def _stored(self, state: dict, name: str) -> dict[str, list[str]]:
        if name not in state["tables"]:
            raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
        return state["tables"][name]

    def _scan(self, state: dict, name: str, parts: list[int] | None = None, hidden: bool = False) -> DataFrame:
        table = self._stored(state, name)
        schema = schemas.STORED_SCHEMAS.get(name)
        if hidden:
            schema = T.StructType([*schema.fields, T.StructField(schemas.ROW_HASH, T.LongType())])
        wanted = None if parts is None else {f"{PART}={part}" for part in parts}
        rows = self._read([f for f in table[ACCEPTED] if wanted is None or f.rsplit("/", 1)[1] in wanted], schema)
        if table[WITHDRAWN]:
            key = schemas.KEYS[name]
            rows = rows.join(self._read(table[WITHDRAWN], T.StructType([schema[key]])).distinct(), key, "left_anti")
        return rows

    def scan(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """All rows of the stored table ``name`` as of now, or those of some of its parts."""
        return self._scan(self._newest()[1], name, parts)

    def scan_together(self, *names: str) -> list[DataFrame]:
        """Several tables as of the same commit."""
        state = self._newest()[1]
        return [self._scan(state, name) for name in names]

    def scan_rejected(self, name: str, hidden: bool = False) -> DataFrame:
        """Rows of checked deliveries of ``name`` that were set aside, with the reason.

        A row that was accepted, or only lacked a parent, until another row came
        with its key counts as a conflict like all rows of that key.
        """
        extra = [T.StructField(schemas.ROW_HASH, T.LongType())] if hidden else []
        schema = T.StructType([*schemas.STORED_SCHEMAS[name].fields, *schemas.REJECT_FIELDS, *extra])
        table = self._newest()[1]["tables"].get(name, {REJECTED: [], WITHDRAWN: []})
        rejected = self._read(table[REJECTED], schema)
        if not table[WITHDRAWN]:
            return rejected
        key, withdrawn = schemas.KEYS[name], self._read(table[WITHDRAWN], schema)
        outdated = F.col("reason") == schemas.MISSING_PARENT
        still = rejected.where(outdated).join(withdrawn.select(key).distinct(), key, "left_anti").select(*rejected.columns)
        return rejected.where(~outdated).unionByName(still).unionByName(withdrawn)

    def history(self, name: str, among: Column) -> DataFrame:
        """Stored and set-aside rows that meet a condition, with their hash and, if set aside, the reason."""
        stored = self._scan(self._newest()[1], name, hidden=True).where(among)
        return stored.unionByName(self.scan_rejected(name, hidden=True).where(among), allowMissingColumns=True)

    def has_segment(self, name: str, segment: str) -> bool:
        """Whether a segment of this name, or a later batch of its stream, was ever stored.

        Rows that were stored and later deleted do not come back when their
        batch is run again.
        """
        series, number = _batch(segment)
        return self._newest()[1]["batches"].get(f"{name}|{series}", -1) >= number

    # -- writing -----------------------------------------------------------
    def materialize(self, name: str, df: DataFrame, sort_key: str | None = None) -> DataFrame:
        """Store a query result as a new table; fails if the table exists."""
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists under {self.root}")
        return self.replace(name, df, sort_key)

    def replace(self, name: str, df: DataFrame, sort_key: str | None = None) -> DataFrame:
        """Swap the whole table for ``df`` in one commit and return the new rows."""
        with self.change() as change:
            rows = change.replace(name, df, sort_key)
        return rows

    def append(self, name: str, df: DataFrame, segment: str | None = None, key: str | None = None, split: bool = False) -> bool:
        """Add ``df`` to the table as one commit.

        With ``key``, the batch is first checked: a key that is NULL, held by
        two different rows of the batch or already stored, or a foreign key
        whose parent isn't stored, raises :class:`KeyViolation` and nothing is
        written. With ``split``, ``df`` carries a ``status`` column and all
        parts are written in one pass; the table holds the accepted part. A
        named ``segment`` already stored is skipped and ``False`` is returned.
        """
        if segment is not None and self.has_segment(name, segment):
            return False
        if key is not None:
            self.check_new_keys(name, df, key)
        with self.change() as change:
            change.append(name, df, segment, split)
        return True

    def check_new_keys(self, name: str, df: DataFrame, key: str) -> None:
        """Raise :class:`KeyViolation` if ``df`` would break a primary or foreign key."""
        if not df.where(F.col(key).isNull()).isEmpty():
            raise KeyViolation(f"{name}: a key of the batch is NULL")
        for fk in schemas.FOREIGN_KEYS:
            if fk.table == name:
                parents = self.scan(fk.parent).select(F.col(fk.parent_column).alias(fk.column))
                if not df.select(fk.column).dropna().join(parents, fk.column, "left_anti").isEmpty():
                    raise KeyViolation(f"{name}: a {fk.column} of the batch has no stored parent")
        repeated = df.distinct().groupBy(key).count().filter(F.col("count") > 1)
        if not repeated.isEmpty():
            raise KeyViolation(f"{name}: a key is held by two different rows of the batch")
        if self.exists(name):
            stored = self.scan(name).select(key)
            clash = df.select(key).join(stored, key, "left_semi")
            if not clash.isEmpty():
                raise KeyViolation(f"{name}: a key of the batch is already stored")

    def delete_where(self, name: str, condition) -> DataFrame:
        """Remove rows where ``condition`` is true; rows where it is NULL stay."""
        rows = self._scan(self._newest()[1], name, hidden=name in schemas.BASE_TABLES)
        return self.replace(name, rows.filter(~F.coalesce(condition, F.lit(False))))

    def retype_column(self, name: str, column: str, dtype) -> DataFrame:
        """Rewrite the table with ``column`` cast to ``dtype``."""
        df = self.scan(name)
        return self.replace(name, df.withColumn(column, df[column].cast(dtype)))

    def create_tables(self) -> None:
        """Create the six base tables, empty and typed."""
        for name in schemas.BASE_TABLES:
            empty = self.spark.createDataFrame([], schemas.STORED_SCHEMAS[name])
            self.materialize(name, empty)

    # -- housekeeping --------------------------------------------------------
    def merge_files(self, name: str) -> bool:
        """Merge a table's small files; returns whether there was anything to merge.

        Tables kept in parts have one file a part already.
        """
        table = self._stored(self._newest()[1], name)
        if any(f"/{PART}=" in folder for folder in table[ACCEPTED]):
            return False
        sizes = dict(self.data_files(name))
        used = {part: [size for path, size in sizes.items() if any(f"/{folder}/" in path for folder in table[part])] for part in table}
        needed = {part: max(1, -(-sum(own) // FILE_BYTES)) for part, own in used.items()}
        if not table[WITHDRAWN] and all(len(own) <= needed[part] for part, own in used.items()):
            return False
        rows = self._scan(self._newest()[1], name, hidden=name in schemas.BASE_TABLES)
        folders = {ACCEPTED: self._write(name, rows.coalesce(needed[ACCEPTED]), None, None), REJECTED: [], WITHDRAWN: []}
        if table[REJECTED] or table[WITHDRAWN]:
            rejected = self.scan_rejected(name, hidden=True).coalesce(needed[REJECTED] + needed[WITHDRAWN] - 1)
            folders[REJECTED] = self._write(name, rejected, None, None)

        def step(state: dict) -> None:
            # What other writers added meanwhile stays as it is.
            own = state["tables"][name]
            if any(set(table[part]) - set(own[part]) for part in table):
                raise RuntimeError(f"{name} was replaced while its files were merged; nothing was changed")
            for part in table:
                own[part] = folders[part] + [f for f in own[part] if f not in table[part]]
            for note, value in list(state["notes"].items()):
                if value == table[ACCEPTED] + table[WITHDRAWN]:
                    state["notes"][note] = own[ACCEPTED] + own[WITHDRAWN]

        self._commit([step], set())
        return True

    def remove_outdated(self, keep_seconds: float) -> int:
        """Remove folders that were replaced longer ago than ``keep_seconds``, so that running readers can finish.

        Only folders that this process wrote are removed. Returns their number.
        """
        limit, removed = time.time() - keep_seconds, 0
        for folder, since in list(_OUTDATED.items()):
            if folder.startswith(f"{self.root}/") and since <= limit:
                whole = "/".join(folder.split("/")[: self.root.count("/") + 3])
                if whole in _WRITTEN:
                    fs, hpath = self._at(folder[len(self.root) + 1 :])
                    removed += fs.delete(hpath, True)
                del _OUTDATED[folder]
        return removed

    # -- views ---------------------------------------------------------------
    def register_view(self, view: str, table: str, report: Callable[[DataFrame], DataFrame], order: str | None = None) -> DataFrame:
        """Create a view of a report on a stored table that stays current whoever writes to the table.

        The report's rows are stored in the same commit as each change of the
        table, and the view is one of the session catalog: other sessions see
        it too, and other applications if they share the catalog. ``report``
        must be a function of a module, so that other writers can import it.
        """
        if "<" in report.__qualname__:
            raise ValueError("the report of a view must be a function that other writers can import")
        named = {"table": table, "report": f"{report.__module__}:{report.__qualname__}", "order": order}
        self._commit([lambda state: state["views"].update({view: dict(named)})], set())
        return self.spark.table(view)

    def refresh_views(self) -> None:
        """Point the catalog's views at the newest rows, for a catalog that other writers don't share."""
        self._point_views(self._newest()[1])

    def _point_views(self, state: dict, changed: int | None = None) -> None:
        for name, view in state["views"].items():
            if "rows" in view and changed in (None, view["changed"]):
                order = f" ORDER BY {view['order']}" if view["order"] else ""
                self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{self.root}/{view['rows']}`{order}")


def _folders(state: dict) -> set[str]:
    """All folders that a commit names."""
    rows = {folder for table in state["tables"].values() for part in table.values() for folder in part}
    return rows | {view["rows"] for view in state["views"].values() if "rows" in view}
