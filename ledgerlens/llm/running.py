"""Running totals over a whole table, however its rows are spread over keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import shared_root


def _before(batches: Iterator[pa.RecordBatch], value: str, total: str) -> Iterator[pa.RecordBatch]:
    """Put the sum of ``value`` over a task's earlier rows into column ``total``."""
    done = 0
    for batch in batches:
        sums = np.cumsum(np.concatenate([[done], batch.column(value).to_numpy()]))
        done = int(sums[-1])
        yield batch.set_column(batch.schema.get_field_index(total), total, pa.array(sums[:-1]))


def running_total(rows: DataFrame, value: Column, *order: str, total: str = "before") -> DataFrame:
    """Add column ``total``: the sum of ``value`` (a whole number, not null) over all rows earlier in ``order``.

    Rows are dealt out by ranges of ``order``, so a key that holds a large
    part of them takes as many tasks as it needs, and rows that are equal in
    ``order`` are split as well.  One number for each task reaches the driver.
    The result lies in the session's checkpoint folder.
    """
    shared_root(rows.sparkSession)
    # the arrival number splits rows that are equal otherwise
    keyed = rows.withColumns({"_value": value.cast("long"), total: F.lit(0).cast("long"), "_arrival": F.monotonically_increasing_id()})
    dealt = keyed.repartitionByRange(*order, "_arrival").sortWithinPartitions(*order, "_arrival").drop("_arrival").withColumn("_task", F.spark_partition_id())
    summed = dealt.mapInArrow(lambda batches: _before(batches, "_value", total), dealt.schema).checkpoint()
    sums = summed.groupBy("_task").agg(F.sum("_value").alias("n")).orderBy("_task").collect()
    starts = dict(zip((s._task for s in sums), np.cumsum([0] + [s.n for s in sums]).tolist(), strict=False))
    start = F.element_at(F.create_map(*(F.lit(int(x)) for pair in starts.items() for x in pair)), F.col("_task")) if starts else F.lit(0)
    return summed.withColumn(total, F.col(total) + start).drop("_task", "_value")
