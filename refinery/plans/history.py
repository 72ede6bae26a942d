"""What is known about customers over time, since the silver table keeps one version only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.dedupe import dedupe_by_key
from refinery.plans.silver import clean_customers, customer_survivor_order


def changed_rows(df: DataFrame, keys: list[str], at: str, state: str) -> DataFrame:
    """Rows whose ``state`` differs from that of the row before, by ``at``, with the same ``keys``; the first included."""
    before = F.lag(state).over(Window.partitionBy(*keys).orderBy(at))
    return df.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col(state))).drop("_before")


def customer_history(bronze: DataFrame) -> DataFrame:
    """Every cleaned version of each customer with the time it held: from ``valid_from`` to before ``valid_to``.

    Of several rows of a customer that landed at once, the one that comes first
    in the survivor order counts.  A row opens a version when any cleaned
    attribute differs from the row before, so re-sent copies open none and a
    return to old values does.  The latest version has no ``valid_to``.  Rows
    without an id or landing time are left out.
    """
    cleaned = clean_customers(dedupe_by_key(bronze, ["customer_id", "landed_at"], customer_survivor_order()))
    attributes = [c for c in cleaned.columns if c not in ("customer_id", "landed_at", "ingestion_timestamp")]
    rows = cleaned.select(
        "customer_id", "landed_at", F.struct(*attributes).alias("state"), F.trunc("landed_at", "month").alias("month")
    )
    # Copies go month by month first, so a customer sent very often doesn't gather in one task.
    changes = changed_rows(rows, ["customer_id", "month"], "landed_at", "state")
    versions = changed_rows(changes, ["customer_id"], "landed_at", "state")
    following = F.lead("landed_at").over(Window.partitionBy("customer_id").orderBy("landed_at"))
    return versions.select("customer_id", "state.*", F.col("landed_at").alias("valid_from"), following.alias("valid_to"))
