"""A run: one staged text table and the shared tables derived from it, built once.

Staging sorts the source once to number its rows; the value histogram scans
the table once and needs no such numbers. Both are written under the session's checkpoint
folder and every later job of the same Spark application reads them back,
so a profile, a chart and a preview never repeat that work.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass, replace
from dataclasses import field as attribute

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import field
from ..functions.values import date_value, num_value, strip_cell
from ..operators import profile as prof
from ..operators.headers import role_catalog
from ..session import configure, new_work_dir
from ..sources.staging import read_staged, stage_cells, stage_with_row_index, write_staged
from ..specs import TableInfo
from .choices import Fields

_RUNS: dict[tuple[str, str, str], "TextRun"] = {}
_LOCK = threading.Lock()


@dataclass
class TextRun:
    """Staged text table of one source with its ordering keys and data columns."""

    spark: SparkSession
    source: str
    keys: tuple[str, ...]
    data_columns: tuple[str, ...]
    source_type: str = "csv"
    folder: str = ""
    _staged: DataFrame | None = None
    _histogram: DataFrame | None = None
    _kinds: DataFrame | None = None
    _info: TableInfo | None = None
    _bounds: dict | None = None
    _fields: Fields | None = None
    _tables: dict = attribute(default_factory=dict)
    _lock: threading.RLock = attribute(default_factory=threading.RLock)

    def raw(self) -> DataFrame:
        return self.spark.read.parquet(self.source)

    def staged(self) -> DataFrame:
        """The staged table (row_index, keys, data columns), written on first use."""
        with self._lock:
            if self._staged is None:
                staged = stage_with_row_index(self.raw(), list(self.keys), list(self.data_columns))
                write_staged(staged, self.folder, self.source.rstrip("/").split("/")[-1], self.source_type,
                             self.data_columns)
                self._staged = read_staged(self.spark, self.folder)
            return self._staged

    def texts(self) -> DataFrame:
        """The data columns as staged, for jobs that need no row order: the source is not sorted for them."""
        with self._lock:
            return stage_cells(self.raw(), self.data_columns) if self._staged is None else self._staged

    def histogram(self) -> DataFrame:
        """(column, value, count) over the staged data columns, written on first use."""
        with self._lock:
            if self._histogram is None:
                path = f"{self.folder}/histogram"
                if self._staged is None:  # equal texts are counted before they are stripped
                    counts = prof.value_histogram(self.raw(), self.data_columns)
                    found = counts.groupBy("column", strip_cell("value").alias("value")).agg(F.sum("count").alias("count"))
                else:
                    found = prof.value_histogram(self._staged, self.data_columns)
                found.write.parquet(path)
                self._histogram = self.spark.read.parquet(path)
            return self._histogram

    def kinds(self) -> DataFrame:
        """Per-column statistics with the inferred kind (one small row per column)."""
        hist = self.histogram()
        with self._lock:
            if self._kinds is None:
                catalog = prof.column_catalog(self.spark, self.data_columns)
                kinds = prof.infer_kinds(prof.column_stats(hist), catalog)
                path = f"{self.folder}/kinds"
                kinds.write.parquet(path)
                self._kinds = self.spark.read.parquet(path)
            return self._kinds

    def info(self) -> TableInfo:
        """Column kinds as driver metadata (one entry per column)."""
        kinds = self.kinds()
        with self._lock:
            if self._info is None:
                rows = kinds.select("column", "position", "kind").orderBy("position").collect()
                self._info = TableInfo(kinds={r["column"]: r["kind"] for r in rows})
            return self._info

    def typed_info(self) -> TableInfo:
        """:meth:`info` that also names the columns of :meth:`typed` that hold cells as read."""
        info = self.info()
        place = {c: i for i, c in enumerate(info.columns)}
        return replace(info, numbers={c: f"__number_{place[c]}" for c, k in info.kinds.items() if k == "num"},
                       times={c: f"__time_{place[c]}" for c, k in info.kinds.items() if k == "time"})

    def typed(self) -> DataFrame:
        """The staged table with every number and date also stored as read, written on first use.

        Filters on them use the statistics of the files, and no later job parses these cells.
        """
        info = self.typed_info()
        return self.materialize("typed", lambda: self.staged().select(
            "*", *[num_value(field(c)).alias(name) for c, name in info.numbers.items()],
            *[date_value(field(c)).alias(name) for c, name in info.times.items()]))

    def cells(self) -> tuple[DataFrame, TableInfo]:
        """The table and its columns for a job that reads its cells once: :meth:`typed` if written, else :meth:`texts`."""
        with self._lock:
            return (self.typed(), self.typed_info()) if "typed" in self._tables else (self.texts(), self.info())

    def fields(self) -> Fields:
        """Profiled columns with the business roles they play (driver metadata)."""
        profile = self.profile()
        with self._lock:
            if self._fields is None:
                roles = role_catalog(profile).select("role", "column", "rank", "position").collect()
                self._fields = Fields.of(profile.orderBy("position").collect(), roles)
            return self._fields

    def bounds(self) -> dict:
        """First and last calendar day of each time column (driver metadata)."""
        kinds = self.kinds()
        with self._lock:
            if self._bounds is None:
                rows = kinds.where(F.col("kind") == "time").select(
                    "column", F.to_date("first_ts").alias("lo"), F.to_date("last_ts").alias("hi")).collect()
                self._bounds = {r["column"]: (r["lo"], r["hi"]) for r in rows}
            return self._bounds

    def materialize(self, name: str, build) -> DataFrame:
        """Write ``build()`` once under this run's folder and read it back on every later call.

        Each attempt has a folder of its own, so a failed one does not stop the next.
        """
        with self._lock:
            if name not in self._tables:
                path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
                build().write.parquet(path)
                self._tables[name] = self.spark.read.parquet(path)
            return self._tables[name]

    def profile(self, status: str = "complete") -> DataFrame:
        return prof.profile_from_stats(self.kinds(), status)


def text_run(spark: SparkSession, source: str, keys: tuple[str, ...], source_type: str = "csv") -> TextRun:
    """The run of ``source`` in this Spark application, created on first use."""
    configure(spark)
    # A table that has grown or was rewritten has other files, so it becomes a new run.
    files = hashlib.sha256("\n".join(sorted(spark.read.parquet(source).inputFiles())).encode()).hexdigest()
    key = (spark.sparkContext.applicationId, source, files)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None:
            columns = [c for c in spark.read.parquet(source).columns if c not in keys]
            name = source.rstrip("/").split("/")[-1].split(".")[0]
            run = TextRun(spark, source, tuple(keys), tuple(columns), source_type, new_work_dir(spark, f"run-{name}"))
            _RUNS[key] = run
        return run
