"""The retail model: bronze, silver and gold tables wired together lazily.

:class:`RetailModel` holds the four bronze DataFrames and derives every other
table from them on first use.  Nothing is computed until an action runs, so a
caller asking for one gold table gets one Spark plan that reads only the
columns it needs from the landed files.  One ``as_of`` time stamps every
table of a run.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import gold, silver
from refinery.plans.bronze import bronze_table
from refinery.plans.schemas import ENTITIES
from refinery.sources.files import read_landed

BRONZE_TABLES = ["bronze_customers", "bronze_products", "bronze_orders", "bronze_order_items"]
SILVER_TABLES = ["silver_customers", "silver_products", "silver_orders", "silver_order_items",
                 "silver_quarantine"]
GOLD_TABLES = ["gold_daily_sales", "gold_product_sales", "gold_customer_sales"]
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES


def run_time(as_of=None) -> datetime:
    """One audit time for a run: ``as_of`` when given, else now (UTC)."""
    return as_of if as_of is not None else datetime.now(timezone.utc)


def read_landed_tables(spark: SparkSession, landing_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four landed tables of a folder, keyed by entity, as text plus ``landed_at``."""
    out = {}
    for entity, (table, fields, _key) in ENTITIES.items():
        suffix = "" if fmt == "csv" else f".{fmt}"
        out[entity] = read_landed(spark, f"{landing_dir.rstrip('/')}/{table}{suffix}", fields, fmt)
    return out


class RetailModel:
    """Bronze, silver and gold tables of one run, built lazily from bronze."""

    def __init__(self, bronze: dict[str, DataFrame], as_of=None):
        self.as_of = run_time(as_of)
        self._bronze = bronze

    @classmethod
    def from_landed(cls, landed: dict[str, DataFrame], as_of=None) -> "RetailModel":
        """Stamp landed rows into bronze and build the model on them."""
        when = run_time(as_of)
        bronze = {
            entity: bronze_table(landed[entity], ENTITIES[entity][1], when) for entity in ENTITIES
        }
        return cls(bronze, when)

    @classmethod
    def from_folder(cls, spark: SparkSession, landing_dir: str, as_of=None,
                    fmt: str = "parquet") -> "RetailModel":
        """Model over the four landed tables in ``landing_dir``."""
        return cls.from_landed(read_landed_tables(spark, landing_dir, fmt), as_of)

    # Bronze ------------------------------------------------------------------
    @property
    def bronze_customers(self) -> DataFrame:
        return self._bronze["customers"]

    @property
    def bronze_products(self) -> DataFrame:
        return self._bronze["products"]

    @property
    def bronze_orders(self) -> DataFrame:
        return self._bronze["orders"]

    @property
    def bronze_order_items(self) -> DataFrame:
        return self._bronze["order_items"]

    # Silver ------------------------------------------------------------------
    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze_customers, self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.bronze_products, self.as_of)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.bronze_orders, self.silver_customers, self.as_of)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(
            self.bronze_order_items, self.silver_orders, self.silver_products, self.as_of
        )

    @cached_property
    def silver_quarantine(self) -> DataFrame:
        return silver.silver_quarantine(
            self.bronze_orders, self.bronze_order_items, self.silver_customers,
            self.silver_orders, self.silver_products, self.as_of,
        )

    # Gold --------------------------------------------------------------------
    @cached_property
    def gold_daily_sales(self) -> DataFrame:
        return gold.gold_daily_sales(self.silver_orders, self.silver_order_items, self.as_of)

    @cached_property
    def gold_product_sales(self) -> DataFrame:
        return gold.gold_product_sales(self.silver_order_items, self.silver_products, self.as_of)

    @cached_property
    def gold_customer_sales(self) -> DataFrame:
        return gold.gold_customer_sales(
            self.silver_orders, self.silver_order_items, self.silver_customers, self.as_of
        )

    def table(self, name: str) -> DataFrame:
        """Any of the twelve tables by name."""
        if name not in ALL_TABLES:
            raise KeyError(name)
        return getattr(self, name)
