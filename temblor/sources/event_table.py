"""The event table: Parquet partitioned by ``event_date``, append-only, no key.

The table is its own deduplication state: loaders read the stored ids inside every batch
(a DataFrame keeps its first file listing, so the read is never cached across batches) and
append only rows whose id is absent.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import fcntl
import json
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from temblor.schema import TABLE_COLUMNS, table_schema

# Above this many days, a dated scan lists the whole table and filters instead of naming
# each date folder in one glob.
MAX_NAMED_DAYS = 400
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def date_bounds(first: dt.date | None, last: dt.date | None,
                margin_days: int) -> tuple[dt.date, dt.date] | None:
    """``[first - margin, last + margin]``, or None when there is no first or last date."""
    if first is None or last is None:
        return None
    return first - dt.timedelta(days=margin_days), last + dt.timedelta(days=margin_days)


def rows_near_dates(rows: DataFrame, first: dt.date | None, last: dt.date | None,
                    margin_days: int) -> DataFrame:
    """The rows whose ``event_date`` lies within ``margin_days`` of ``[first, last]``, and
    the rows without a date. The bounds are literals, so a partitioned scan is pruned."""
    date = F.col("event_date")
    bounds = date_bounds(first, last, margin_days)
    if bounds is None:
        return rows.where(date.isNull())
    lo, hi = bounds
    return rows.where(date.isNull() | ((date >= F.lit(lo)) & (date <= F.lit(hi))))


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[5:]
    return None if "://" in path else path


class EventTable:
    """A date-partitioned Parquet event table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, single_writer: bool = False):
        self.spark = spark
        self.single_writer = single_writer
        self.path = path.rstrip("/")

    def _read(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(table_schema()).parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self) -> bool:
        """Whether the table's folder exists (resolving the path lists files; no job runs)."""
        return self._read() is not None

    def scan(self) -> DataFrame:
        """Every stored row with the fixed 38-column schema; a missing table reads as empty.

        While a replacement is unfinished, its rows are read from where they were staged.
        """
        df = self._read()
        if df is None:
            df = self.spark.createDataFrame([], table_schema())
        unfinished = self._unfinished()
        if unfinished is not None:
            staged = self.spark.read.schema(table_schema()).parquet(unfinished["staged"])
            if unfinished["first"] is None:
                return staged.select(*TABLE_COLUMNS)
            replaced = F.col("event_date").between(
                F.lit(unfinished["first"]).cast("date"), F.lit(unfinished["last"]).cast("date"))
            df = df.where(~F.coalesce(replaced, F.lit(False))).select(*TABLE_COLUMNS).union(
                staged.select(*TABLE_COLUMNS))
        return df.select(*TABLE_COLUMNS)

    def ids(self) -> DataFrame:
        """Distinct non-null stored ids; the scan reads only the ``id`` column."""
        return self.scan().select("id").where(F.col("id").isNotNull()).distinct()

    def scan_near(self, first: dt.date | None, last: dt.date | None,
                  margin_days: int) -> DataFrame:
        """The stored rows dated within ``margin_days`` of ``[first, last]``, and those
        without a date.

        Only those date folders are listed (one glob naming each of them), so the cost does
        not grow with the table's history; a span of more than ``MAX_NAMED_DAYS`` days falls
        back to a pruned scan of the whole table.
        """
        bounds = date_bounds(first, last, margin_days)
        many_days = bounds is not None and (bounds[1] - bounds[0]).days >= MAX_NAMED_DAYS
        if many_days or self._unfinished() is not None:
            return rows_near_dates(self.scan(), first, last, margin_days)
        names = [NULL_PARTITION]
        if bounds is not None:
            lo, hi = bounds
            names += [(lo + dt.timedelta(days=k)).isoformat() for k in range((hi - lo).days + 1)]
        pattern = f"{self.path}/event_date={{{','.join(names)}}}"
        try:
            df = (self.spark.read.schema(table_schema()).option("basePath", self.path)
                  .parquet(pattern))
        except AnalysisException:  # none of the folders exists
            return self.spark.createDataFrame([], table_schema())
        return rows_near_dates(df.select(*TABLE_COLUMNS), first, last, margin_days)

    def reset(self) -> None:
        """Create the table empty, dropping any content."""
        self._finish_replacement()
        empty = self.spark.createDataFrame([], table_schema())
        empty.write.mode("overwrite").partitionBy("event_date").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows in table form; never replaces or merges.

        ``REBALANCE`` lets adaptive execution split a date that holds a large share of the
        rows, so one busy day does not end up in one task and one huge file. A replacement
        that was interrupted is finished first.
        """
        self._finish_replacement()
        out = rows.select(*TABLE_COLUMNS).hint("rebalance", "event_date")
        out.write.mode("append").partitionBy("event_date").parquet(self.path)

    def replace(self, staged: str, first: dt.date | None = None,
                last: dt.date | None = None) -> None:
        """Replace the content with the event rows staged as Parquet at ``staged``.

        With ``first`` and ``last``, only the partitions of these days are replaced, each of
        which must have rows in ``staged``. The replacement is noted beside the table before
        it starts. If it is interrupted, readers take the rows from ``staged`` and the next
        writer finishes it, so keep that folder until then.
        """
        self._finish_replacement()
        days = [None if d is None else d.isoformat() for d in (first, last)]
        self._note({"key": uuid.uuid4().hex, "done": False, "staged": staged,
                    "first": days[0], "last": days[1]})
        self._finish_replacement()

    def _note(self, entry: dict) -> None:
        """Add a line to the log of replacements beside the table."""
        (self.spark.range(1).select(F.lit(json.dumps(entry)).alias("value"))
         .write.mode("append").text(f"{self.path}.replacements"))

    def _unfinished(self) -> dict | None:
        """The replacement that was started and not finished, if any."""
        try:
            lines = self.spark.read.text(f"{self.path}.replacements").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        entries = [json.loads(line.value) for line in lines]
        done = {e["key"] for e in entries if e["done"]}
        return next((e for e in entries if e["key"] not in done), None)

    def _finish_replacement(self) -> None:
        entry = self._unfinished()
        if entry is None:
            return
        rows = self.spark.read.schema(table_schema()).parquet(entry["staged"])
        mode = "static" if entry["first"] is None else "dynamic"
        (rows.select(*TABLE_COLUMNS).hint("rebalance", "event_date")
         .write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("event_date").parquet(self.path))
        self._note({"key": entry["key"], "done": True})

    @contextlib.contextmanager
    def writer_lock(self) -> Iterator[None]:
        """Hold the table's single-writer lock for the duration of a check-then-append.

        The lock is taken on a file next to the table, and the system frees it when its process
        ends, however that happens. A second loader fails fast instead of racing. Stores without
        file locks are refused unless the table was opened with ``single_writer``, by which the
        caller vouches that no other process writes.
        """
        local = _local(self.path)
        if local is None:
            if not self.single_writer:
                raise RuntimeError(f"{self.path} is on a store without file locks; open it with "
                                   "single_writer=True if no other process writes to it")
            yield
            return
        os.makedirs(os.path.dirname(local) or ".", exist_ok=True)
        lock = f"{local}.lock"
        with open(lock, "a+", encoding="utf-8") as file:
            try:
                fcntl.flock(file, fcntl.LOCK_EX | fcntl.LOCK_NB)
            except BlockingIOError as exc:
                file.seek(0)
                holder = file.read().strip() or "unknown"
                raise RuntimeError(f"another loader is writing {self.path} (lock {lock}, "
                                   f"process {holder})") from exc
            file.truncate(0)
            file.write(str(os.getpid()))
            file.flush()
            yield


def as_event_table(spark: SparkSession, table) -> EventTable:
    """``table`` as an event table: a path names a Parquet ``EventTable``; a table object
    with the same calls (such as ``temblor.sources.jdbc_table.JdbcEventTable``) is used as
    it is."""
    if isinstance(table, str):
        return EventTable(spark, table)
    return table
