"""Running totals over tables of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temblor.session import new_work_dir


def running_total(rows: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over each row and all rows before it, in the order of ``order``.

    The rows are sorted over all tasks. A task adds up its own part, and only the sums of the parts
    are added up in one place. No two rows may have the same place in the order.
    """
    path = f"{new_work_dir(rows.sparkSession, 'running')}/parts"
    # Written once, since the parts' bounds differ from one run of the sort to the next.
    rows.withColumn("_value", value.cast("long")).repartitionByRange(*order).withColumn(
        "_part", F.spark_partition_id()).write.parquet(path)
    parts = rows.sparkSession.read.parquet(path)
    sums = parts.groupBy("_part").agg(F.sum("_value").alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")
    own = F.sum("_value").over(Window.partitionBy("_part").orderBy(*order))
    return parts.join(F.broadcast(sums.select("_part", before.alias("_before"))), "_part").withColumn(
        name, own + F.col("_before")).select(*rows.columns, name)
