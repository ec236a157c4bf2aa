"""A dense, distributed global rank.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the ranking order, written
to the shared checkpoint folder (so every later pass sees the same
partitions), counted per partition, and numbered as the partition's offset
plus the row's position inside it.  Only one count per partition reaches the
driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input before the shuffle; materialise
    # the input once so that its plan is not run twice.
    rows = cut_lineage(df, "rank_input")
    ordered = cut_lineage(
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "rank_ordered",
    )
    counts = ordered.groupBy("_part").count().orderBy("_part").collect()
    starts = [0] + list(accumulate(r["count"] for r in counts))[:-1]
    offsets = spark.createDataFrame(
        [(r["_part"], s) for r, s in zip(counts, starts)], "_part int, _start long"
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within the partition in the lower 33.
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_start") + local + F.lit(1))
        .drop("_part", "_pos", "_start")
    )
