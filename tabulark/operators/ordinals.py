"""Dense 1-based positions in a sort order, computed without a single-task window.

``row_number()`` over a window with no (or a skewed) partition key sorts every
row of a group inside one task. The functions here instead

1. range-partition the rows on the full sort key (so even a key holding a
   third of all rows is spread over many tasks) and sort inside each task;
2. tag each row with its task's partition id and a per-task running id,
   then checkpoint, so both values are fixed even if a task is re-run;
3. count rows per (task partition, group) — a table no larger than the
   number of partitions times the groups that cross them — and turn the
   counts into per-group offsets;
4. join the offsets back. Without groups the offset table has one row per
   task partition and is broadcast; with groups its size depends on the
   data, so adaptive execution picks a broadcast only when the measured
   size is below its threshold.

The result equals ``row_number().over(partitionBy(group).orderBy(order))``
for unit weights and a running ``sum(weight)`` for weighted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_PID = "__pid"
_RID = "__rid"


def ordinal_name(columns: Sequence[str]) -> str:
    """Name of a run's row ordinal: ``row_index``, with underscores in front if a column is called so."""
    name = "row_index"
    while name in columns:
        name = f"_{name}"
    return name


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def _ranged(df: DataFrame, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + _cols(order)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def with_positions(df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = (),
                   name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within ``group``.

    Rows that tie on the whole order key get distinct, arbitrary positions, so
    callers order on a key that is unique up to identical rows.
    """
    group = list(group)
    tagged = (_ranged(df, group, order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_RID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = tagged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias("__n"), F.min(_RID).alias("__first"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    stats = stats.drop("__n")
    joined = _null_safe_join(tagged, stats if group else F.broadcast(stats), [_PID, *group])
    helpers = {_PID, _RID, "__first", "__before"} - {name}
    return joined.withColumn(name, (F.col("__before") + F.col(_RID) - F.col("__first") + 1).cast("long")).drop(*helpers)


def with_running_total(df: DataFrame, order: Sequence[str | Column], weight: str, group: Sequence[str] = (),
                       name: str = "running_before") -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the rows before this one in ``order`` within ``group``."""
    group = list(group)
    order_cols = _cols(order)
    tagged = _ranged(df, group, order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy(_PID, *group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("__local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    stats = tagged.groupBy(_PID, *group).agg(F.sum(weight).alias("__n"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    joined = _null_safe_join(tagged, stats if group else F.broadcast(stats), [_PID, *group])
    helpers = {_PID, "__local", "__before"} - {name}
    return joined.withColumn(name, F.col("__before") + F.col("__local")).drop(*helpers)


# Line numbers per block for :func:`with_line_ordinals`: a block is numbered by
# one window task, so it bounds the rows one task sorts.
LINE_BLOCK = 1 << 20
# Up to this many blocks, their offsets (24 bytes each) are sent to every task; more are joined with a shuffle.
SMALL_BLOCK_TABLE = 1 << 20


def with_line_ordinals(df: DataFrame, file_key: str, line_key: str, name: str = "ordinal",
                       block: int = LINE_BLOCK) -> DataFrame:
    """0-based ordinal in ascending (file_key, line_key) order for integer line numbers.

    Lines are cut into blocks of ``block`` consecutive line numbers per file.
    Row counts per block (a table of about rows / block entries) give each
    block's offset; rows are numbered inside their block by a window whose
    partition never exceeds one block, so a file holding a third of all rows
    is still numbered by many tasks. Rows equal in both keys get distinct,
    arbitrary ordinals. Only the small block-count table is checkpointed;
    the rows themselves are read once for the counts and once for numbering,
    and both reads see the same input.
    """
    blk = F.floor(F.col(line_key) / block).cast("long")
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn("__blk", blk)
    counts = keyed.groupBy(file_key, "__blk").agg(F.count(F.lit(1)).alias("__n")).checkpoint(eager=True)
    offsets = with_running_total(counts, [F.col(file_key).asc(), F.col("__blk").asc()], "__n", name="__off")
    offsets = offsets.select(file_key, "__blk", "__off")
    inside = Window.partitionBy(file_key, "__blk").orderBy(line_key)
    numbered = keyed.withColumn("__in", F.row_number().over(inside))
    if counts.count() <= SMALL_BLOCK_TABLE:
        offsets = F.broadcast(offsets)
    # The window has left each task's rows in this order, so Spark sorts again only after a shuffle join.
    joined = numbered.join(offsets, [file_key, "__blk"]).sortWithinPartitions(file_key, "__blk", line_key)
    return joined.withColumn(name, (F.col("__off") + F.col("__in") - 1).cast("long")).drop("__blk", "__in", "__off")
