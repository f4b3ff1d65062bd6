"""The event table in a relational database, reached through Spark's JDBC source and sink.

``JdbcEventTable`` offers the same calls as the Parquet ``EventTable`` (scan, ids, append,
reset, replace, writer_lock), so the loaders, compaction and the dashboard jobs run unchanged
against a database such as PostgreSQL. The driver jar of the database must be on the
classpath.

Reads are split into parallel range queries on ``event_date`` (the first range also takes
the rows without a date), so a large table is not pulled through one connection. Writes run
one transaction per task and cap the number of concurrent connections. A task retried after
its commit inserts its rows again, and a check-then-append cannot be locked across
executors, so give the table a unique key on ``id``: a repeat then fails the write instead of
storing a second row.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.schema import TABLE_COLUMNS, table_schema
from temblor.sources.event_table import rows_near_dates

# Parallel range queries per scan and concurrent connections per write.
DEFAULT_PARTITIONS = 64
# Rows sent per insert statement batch.
DEFAULT_BATCH_SIZE = 10_000


def range_read_options(column: str, lower, upper, num_partitions: int) -> dict[str, str]:
    """Options that split a JDBC read into ``num_partitions`` ranges of ``column``.

    ``lower`` and ``upper`` are the column's smallest and largest values (dates or numbers);
    they only shape the ranges, every row is read. With no bounds (an empty table, or no
    value in the column) the read is one query.
    """
    if lower is None or upper is None:
        return {}
    parts = max(1, int(num_partitions))
    if lower == upper:
        parts = 1
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(parts)}


class JdbcEventTable:
    """The event table as the database table ``table`` at ``url``."""

    def __init__(self, spark: SparkSession, url: str, table: str,
                 properties: dict[str, str] | None = None,
                 num_partitions: int = DEFAULT_PARTITIONS, split_column: str = "event_date"):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.split_column = split_column

    @property
    def path(self) -> str:
        """Where the table lives, for messages and logs."""
        return f"{self.url}#{self.table}"

    def _options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}

    def _bounds(self):
        """Smallest and largest value of the split column, computed by the database."""
        col = self.split_column
        query = f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {self.table}"
        row = (self.spark.read.format("jdbc").options(**self._options())
               .option("query", query).load().first())
        # By position: some databases return unquoted aliases in upper case.
        return row[0], row[1]

    def _read(self) -> DataFrame:
        lower, upper = self._bounds()
        split = range_read_options(self.split_column, lower, upper, self.num_partitions)
        return (self.spark.read.format("jdbc").options(**self._options())
                .option("dbtable", self.table).options(**split).load())

    def exists(self) -> bool:
        """Whether the table can be read (one aggregate query)."""
        try:
            self._bounds()
        except Exception:  # any failure to query it, a missing table included
            return False
        return True

    def scan(self) -> DataFrame:
        """Every stored row with the fixed 38-column schema.

        Column pruning and simple filters are pushed into the range queries. Unlike a
        Parquet folder, a table that cannot be read is an error, never an empty table: a
        loader must not mistake a lost connection for an empty history. Create the table
        with ``reset`` first.
        """
        return self._read().select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                     for f in table_schema().fields])

    def scan_near(self, first, last, margin_days: int) -> DataFrame:
        """The stored rows dated within ``margin_days`` of ``[first, last]``, and those
        without a date; the date condition is pushed into the range queries."""
        return rows_near_dates(self.scan(), first, last, margin_days)

    def ids(self) -> DataFrame:
        """Distinct non-null stored ids; the range queries select only ``id``."""
        return self.scan().select("id").where(F.col("id").isNotNull()).distinct()

    def _writer(self, rows: DataFrame):
        return (rows.select(*TABLE_COLUMNS).write.format("jdbc").options(**self._options())
                .option("dbtable", self.table)
                .option("numPartitions", str(self.num_partitions))
                .option("batchsize", str(DEFAULT_BATCH_SIZE)))

    def reset(self) -> None:
        """Drop the table and create it empty with the fixed schema.

        Spark creates it without keys; add the unique key on ``id`` with the database's own
        DDL before loading.
        """
        empty = self.spark.createDataFrame([], table_schema())
        self._writer(empty).option("truncate", "false").mode("overwrite").save()

    def append(self, rows: DataFrame) -> None:
        """Insert rows in table form; never replaces or merges."""
        self._writer(rows).mode("append").save()

    def replace(self, staged: str) -> None:
        """Replace the content with the event rows staged as Parquet at ``staged``, keeping the
        table's definition (keys, grants). After an interruption, call it again.
        """
        rows = self.spark.read.schema(table_schema()).parquet(staged)
        self._writer(rows).option("truncate", "true").mode("overwrite").save()

    @contextlib.contextmanager
    def writer_lock(self) -> Iterator[None]:
        """No lock is taken: the table's unique key on ``id`` rejects a racing insert."""
        yield
