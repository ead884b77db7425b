"""A store of tables whose snapshots are replaced together.

A load of one or several tables writes new *version* folders. The tables
switch to them when one small commit file, which names them all, appears
afterwards. So:

* readers see the old snapshots until every new one is complete, and never a
  mix of both;
* a load that fails leaves no commit, and the old snapshots stay current;
* rerunning a stopped refresh writes fresh versions and commits them, ending
  in the same state as an uninterrupted run.

A load is checked before any file of it is written: its columns are brought to
the table's declared types or refused, and a null in a required column refuses
the whole load.

Layout under the store root, through the Hadoop file system API so it works
on any cluster file system::

    <root>/<table>/<version>/part-*.parquet
    <root>/commits/<version>.json      (tables, with path, schema and next id)

Commits sort by creation time, and a table's newest entry counts. Nothing is
ever overwritten or deleted: a commit is a new file, renamed into place from a
temporary name. An existing Parquet dataset can be *adopted* as a table's
current snapshot without copying it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from valuerank.session import ensure_checkpoint_dir, in_parallel

COMMITS = "commits"
COMMIT_SUFFIX = ".json"
AUDIT_COLUMNS = ("id", "updated_at")


class RejectedLoad(ValueError):
    """A load failed validation; the tables keep their previous snapshots."""


@dataclass(frozen=True)
class Snapshot:
    """A table's entry in a commit: where its rows are, its declared schema, next free row id and row count."""

    path: str | None
    schema: dict
    required: list[str]
    next_id: int = 0
    rows: int = 0

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


def add_audit_columns(df: DataFrame, loaded_at: dt.datetime, id_offset: int = 0) -> DataFrame:
    """Stamp rows with a unique ``id`` and the load time ``updated_at``.

    Ids come from ``monotonically_increasing_id`` (unique across partitions,
    no shuffle) shifted by ``id_offset``. The load time is stored as given,
    whatever the time zones of the process and the session.
    """
    ids = (F.monotonically_increasing_id() + F.lit(int(id_offset))).alias("id")
    stamp = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("updated_at")
    return df.select(ids, *df.columns, stamp)


def load_time() -> dt.datetime:
    """Now, to the microsecond, without zone: one load time per run."""
    return dt.datetime.now().replace(tzinfo=None)


def _stored_schema(business: StructType) -> StructType:
    return StructType([StructField("id", LongType()), *business.fields, StructField("updated_at", TimestampNTZType())])


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path

    # -- commits --------------------------------------------------------------------------
    def _fs(self, path: str):
        p = self._path_cls(path)
        return p.getFileSystem(self._conf), p

    def _commits(self) -> list[str]:
        """Names of all commits, newest first."""
        fs, p = self._fs(f"{self.root}/{COMMITS}")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted((n for n in names if n.endswith(COMMIT_SUFFIX)), reverse=True)

    def _read_commit(self, name: str) -> dict[str, dict]:
        fs, p = self._fs(f"{self.root}/{COMMITS}/{name}")
        stream = fs.open(p)
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, tables: dict[str, Snapshot]) -> None:
        version = self._new_version()
        fs, final = self._fs(f"{self.root}/{COMMITS}/{version}{COMMIT_SUFFIX}")
        _, tmp = self._fs(f"{self.root}/{COMMITS}/_tmp-{version}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps({t: asdict(s) for t, s in tables.items()}).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"could not commit {sorted(tables)} to {self.root}")

    @staticmethod
    def _new_version() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    # -- reading --------------------------------------------------------------------------
    def snapshot(self, table: str) -> Snapshot | None:
        """The table's newest entry, or None where there is no such table."""
        for name in self._commits():
            entry = self._read_commit(name).get(table)
            if entry is not None:
                return Snapshot(**entry)
        return None

    def current_path(self, table: str) -> str | None:
        found = self.snapshot(table)
        return found and found.path

    def has(self, table: str) -> bool:
        return self.snapshot(table) is not None

    def read(self, table: str) -> DataFrame:
        """The current snapshot, with the declared columns and types."""
        found = self.snapshot(table)
        if found is None:
            raise KeyError(f"table {table!r} has no committed snapshot in {self.root}")
        return self.rows(found)

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """The rows of a written version, published or not, with the declared columns and types."""
        if snapshot.path is None:
            return self.spark.createDataFrame([], snapshot.columns)
        return self.spark.read.schema(snapshot.columns).parquet(snapshot.path)

    # -- writing --------------------------------------------------------------------------
    def create(self, tables: dict[str, StructType], required: dict[str, str] | None = None) -> list[str]:
        """Create those of ``tables`` that are absent, empty and with these columns; return their names.

        ``required`` names a column by table that may hold no null. A table
        that exists stays as it is.
        """
        required = required or {}
        absent = [t for t in tables if not self.has(t)]
        if absent:
            self._commit({t: Snapshot(None, tables[t].jsonValue(), [required[t]] if t in required else []) for t in absent})
        return absent

    def adopt(self, table: str, path: str) -> None:
        """Make an existing Parquet dataset the table's current snapshot, without copying."""
        rows = self.spark.read.parquet(path)
        top, count = rows.agg(F.max("id") if "id" in rows.columns else F.lit(None), F.count(F.lit(1))).first()
        self._commit({table: Snapshot(path, rows.schema.jsonValue(), [], 0 if top is None else int(top) + 1, count)})

    def _conformed(self, table: str, load: DataFrame, old: Snapshot | None) -> DataFrame:
        """``load`` with the table's declared columns and types; types that do not convert are refused."""
        if old is None:
            return load
        declared = StructType([f for f in old.columns.fields if f.name not in AUDIT_COLUMNS])
        unknown = set(load.columns) - set(declared.names)
        if unknown or set(declared.names) - set(load.columns):
            raise RejectedLoad(f"{table}: columns {load.columns} are not the declared {declared.names}")
        try:
            return load.to(declared)
        except AnalysisException as exc:
            raise RejectedLoad(f"{table}: {exc}") from exc

    def _validated(self, table: str, load: DataFrame, required: list[str]) -> DataFrame:
        """``load``, computed once and without nulls in ``required``."""
        if not required:
            return load
        ensure_checkpoint_dir(self.spark)
        pinned = load.checkpoint()
        nulls = pinned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first().asDict()
        if any(nulls.values()):
            raise RejectedLoad(f"{table}: nulls in required columns {nulls}; previous snapshot kept")
        return pinned

    def write(self, loads: dict[str, DataFrame], *, loaded_at: dt.datetime | None = None,
              name_columns: dict[str, str] | None = None, fresh_ids: bool = True,
              replace_by: list[str] | None = None) -> dict[str, Snapshot]:
        """Check all ``loads`` and write them as new versions, which no reader sees before :meth:`publish`.

        Rows get ``id`` and ``updated_at``; with ``fresh_ids`` the ids start
        above the old snapshot's, so old ids are never reused. With
        ``replace_by``, a load replaces only the old rows that agree with one of
        its rows in these columns; the others stay as they are, with their ids
        and load times. No file is written unless every load is accepted.
        """
        loaded_at = loaded_at or load_time()
        names = name_columns or {}
        old = {t: self.snapshot(t) for t in loads}
        required = {t: sorted({*(old[t].required if old[t] else []), *([names[t]] if t in names else [])}) for t in loads}
        ready = {t: self._conformed(t, load, old[t]) for t, load in loads.items()}
        checked = in_parallel(self.spark, [lambda t=t: self._validated(t, ready[t], required[t]) for t in loads])

        def store(table: str, load: DataFrame) -> Snapshot:
            path = f"{self.root}/{table}/{self._new_version()}"
            first = old[table].next_id if old[table] and fresh_ids else 0
            rows = add_audit_columns(load, loaded_at, first)
            if replace_by and old[table]:
                # The replaced groups are few beside the rows: sent to each task, they leave the old rows where they are.
                replaced = F.broadcast(load.select(*replace_by).distinct())
                kept = self.rows(old[table]).join(replaced, replace_by, "left_anti")
                rows = kept.select(*rows.columns).unionByName(rows)
            rows.write.parquet(path)
            schema = _stored_schema(load.schema)
            top, count = self.spark.read.schema(schema).parquet(path).agg(F.max("id"), F.count("id")).first()
            return Snapshot(path, schema.jsonValue(), required[table], first if top is None else int(top) + 1, count)

        written = in_parallel(self.spark, [lambda t=t, df=df: store(t, df) for t, df in zip(loads, checked)])
        return dict(zip(loads, written))

    def publish(self, written: dict[str, Snapshot]) -> dict[str, int]:
        """Switch all tables of ``written`` to their new versions at once; return their row counts."""
        self._commit(written)
        return {t: s.rows for t, s in written.items()}

    def replace_all(self, loads: dict[str, DataFrame], **options) -> dict[str, int]:
        """Replace several tables together (see :meth:`write`); return their row counts."""
        return self.publish(self.write(loads, **options))

    def replace(self, table: str, df: DataFrame, *, name_column: str | None = None, **options) -> int:
        """Replace one table; return its row count."""
        return self.replace_all({table: df}, name_columns={table: name_column} if name_column else None, **options)[table]
