"""Gap-free row positions (0..n-1) in the order of a column, without a global window.

A global ``row_number()`` would sort every row in one task.  Instead the
rows are range-partitioned on the order column and sorted within each
partition.  Spark's generated ids then hold the partition in their high bits
and the row's place inside it in the low 33 bits; each partition's offset is
the number of rows in the partitions before it.  Only the per-partition
counts reach the driver.  The numbered table is checkpointed so that counting
and numbering see exactly the same partitions.
"""

from __future__ import annotations

from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.session import checkpointed

PLACE_BITS = 33


def with_positions(df: DataFrame, order_col: str, name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint): the row's 0-based rank in ascending ``order_col`` (unique values)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
                          .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", PLACE_BITS)
    counts = sorted(ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return ranged.withColumnRenamed("_at", name)
    starts = zip([r.part for r in counts], accumulate([r.n for r in counts], initial=0))
    offsets = F.create_map(*[F.lit(x).cast("bigint") for x in chain.from_iterable(starts)])
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return ranged.withColumn(name, F.element_at(offsets, part) + place).drop("_at")
