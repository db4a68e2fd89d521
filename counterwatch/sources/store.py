"""Owned tables (catalog, daily, history, warnings, outbox, reports) kept as
versioned Parquet under one root folder.

A change writes new files next to the old ones and then records them in an
append-only log: either a whole new version, or only the rows of some days,
which then replace those days and leave the files of all others as they are.
Nothing is ever deleted or overwritten in place, so a job lost half-way leaves
the previous state readable and can simply run again, and files being read are
never the ones being written. Every write also cuts the lineage of the plans
that follow.
"""

import json
import tempfile
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = ("tbl string, version string, schema string, days array<date>, "
              "written_at timestamp_ntz")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for state: ``spark.checkpoint.dir``.

    A cluster session must name one; otherwise this raises rather than use a
    machine-local folder that other executors could not see. Only a session
    in local mode without one gets a new temporary folder, set as its
    checkpoint folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="counterwatch-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing there. Any
    other failure raises: a table that can't be read is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_version() -> str:
    """A version id that sorts by write time and never collides."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Store:
    """Versioned Parquet tables under ``root``.

    Daily, history and warnings hold one row per day, instance and metric,
    orders of magnitude fewer rows than the counters, so each write goes to a
    few files sorted by ``log_time``: Parquet's row-group statistics then skip
    the days a filter does not ask for, without a folder (and small files) per day.
    Snapshots and counters are large enough for a folder per day; within it, rows are
    ranged by instance, so that a busy day or instance spreads over several files.
    """

    SORTED = {"daily", "history", "warnings"}
    BY_DAY = {"snapshots", "stat_counters", "wait_counters", "time_counters"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._live: dict[str, list] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, parent: str | None = None) -> "Store":
        """A new, empty store in its own folder under ``parent`` (default: the
        session's shared checkpoint folder)."""
        base = parent or shared_folder(spark)
        return cls(spark, f"{base}/counterwatch-{new_version()}")

    def _log_path(self) -> str:
        return f"{self.root}/_versions"

    def live(self, table: str) -> list:
        """(version, schema, days) of the writes that still hold rows, oldest first:
        the newest whole version (days None), then what replaced single days."""
        if table not in self._live:
            log = read_if_there(self.spark, self._log_path(), LOG_SCHEMA)
            if log is None:
                return []
            rows = log.where(F.col("tbl") == table).orderBy("version").collect()  # one per write
            for r in rows:
                self._record(table, r["version"], r["schema"], r["days"])
        return self._live.get(table, [])

    def _record(self, table: str, version: str, schema: str, days):
        if days is None:
            self._live[table] = [(version, schema, None)]
            return
        gone = set(days)
        kept = [(v, s, d if d is None else [x for x in d if x not in gone])
                for v, s, d in self._live[table]]
        self._live[table] = [w for w in kept if w[2] is None or w[2]] + [(version, schema, days)]

    def has(self, table: str) -> bool:
        return bool(self.live(table))

    def read(self, table: str) -> DataFrame:
        """The table as it stands, read with its recorded schema (an empty write
        has no data files to infer one from)."""
        writes = self.live(table)
        if not writes:
            raise KeyError(f"table {table} has not been written to {self.root}")
        replaced = [d for _, _, days in writes if days for d in days]
        schema = StructType.fromJson(json.loads(writes[0][1]))
        columns = list(schema.names)
        base = f"{self.root}/{table}"
        df = (self.spark.read.schema(schema.add("_write", "string")).option("basePath", base)
              .parquet(*[f"{base}/_write={v}" for v, _, _ in writes]))
        if replaced:
            day = F.col("log_time")
            holds = [(F.col("_write") == v) & (day.isin(days) if days else
                                               F.coalesce(~day.isin(replaced), F.lit(True)))
                     for v, _, days in writes]
            df = df.where(reduce(lambda a, b: a | b, holds))
        return df.select(*columns)

    def write(self, table: str, df: DataFrame, columns=None, days=None) -> DataFrame:
        """Write ``df`` and return the table read back.

        Without ``days`` it becomes the whole table. With them it replaces the rows of
        those days alone, and must hold no others; a day without rows is left empty.
        """
        if days is not None:
            days = sorted(set(days))
            if not self.has(table):
                days = None
            elif not days:
                return self.read(table)
        v = new_version()
        out = df.select(*(columns or df.columns))
        rows = out.sortWithinPartitions("log_time") if table in self.SORTED else out
        if table in self.BY_DAY:
            place = ["log_time", "instance_number", "snap_id"]
            rows = out.repartitionByRange(*place).sortWithinPartitions(*place)
        writer = rows.write.partitionBy("log_time") if table in self.BY_DAY else rows.write
        writer.mode("errorifexists").parquet(f"{self.root}/{table}/_write={v}")
        schema = out.schema.json()
        entry = self.spark.createDataFrame(
            [(table, v, schema, days, datetime.now(timezone.utc).replace(tzinfo=None))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path())
        self._record(table, v, schema, days)
        return self.read(table)
