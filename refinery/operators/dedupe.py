"""Deterministic deduplication: keep one whole row per key.

The survivor of a key is the first of its rows under an explicit total order
(ascending, NULLs last unless the caller passes other Column orders), so the
result never depends on file order, partitioning or reruns.

Both operators are safe when one key holds a large share of all rows:

* ``dedupe_by_key`` filters ``row_number() == 1``.  Spark plans this as a
  partial ``WindowGroupLimit`` before the shuffle, so each input partition
  sends at most one row per key across the network.
* ``mark_survivors`` must label every row, so it cannot drop rows early.  It
  first ranks rows within (key, input partition) slots, which spreads a hot
  key over as many tasks as it has input partitions.  Then only the first row
  of each slot meets the others of its key (at most one row per input
  partition), while all other rows stay spread by slot.  The input is
  evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(cols: Sequence[Column | str]) -> list[Column]:
    """Turn column names or expressions into ascending, NULLs-last sort orders."""
    out = []
    for c in cols:
        out.append((F.col(c) if isinstance(c, str) else c).asc_nulls_last())
    return out


def _orders(order_by: Sequence[Column | str]) -> list[Column]:
    return ascending_nulls_last(order_by)


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per non-NULL key: the first row by ``order_by`` (ascending, NULLs last).

    Rows with a NULL key are dropped first, so that they never gather in one
    hot shuffle partition.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    window = Window.partitionBy(*keys).orderBy(*_orders(order_by))
    return (
        df.filter(not_null)
        .withColumn("_survivor_rank", F.row_number().over(window))
        .filter(F.col("_survivor_rank") == 1)
        .drop("_survivor_rank")
    )


def mark_survivors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    flag: str = "is_survivor",
) -> DataFrame:
    """Every input row plus a boolean ``flag``: true for exactly one row per non-NULL key.

    The flagged row is the one ``dedupe_by_key`` keeps (up to rows tied on
    every ordering value, of which exactly one is flagged).  Rows with a NULL
    key get ``flag = false``.
    """
    orders = _orders(order_by)
    in_slot = Window.partitionBy(*keys, "_slot").orderBy(*orders)
    ranked = df.withColumn("_slot", F.spark_partition_id()).withColumn("_slot_rank", F.row_number().over(in_slot))

    # The heads of all slots share one group per key; -1 is no partition's number.
    is_head = F.col("_slot_rank") == 1
    meeting = ranked.withColumn("_group", F.when(is_head, F.lit(-1)).otherwise(F.col("_slot")))
    across_slots = Window.partitionBy(*keys, "_group").orderBy(*orders, F.col("_slot").asc())
    survives = is_head & (F.col("_rank") == 1)
    for k in keys:
        survives = survives & F.col(k).isNotNull()
    return meeting.withColumn("_rank", F.row_number().over(across_slots)).select(*df.columns, survives.alias(flag))
