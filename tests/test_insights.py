"""Buying behaviour and customer history on small hand-written rows."""

import datetime as dt
import random
import uuid
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from refinery.plans import insights, refresh, table_loads
from refinery.plans.history import customer_history
from refinery.plans.retail import read_landed_tables

D = dt.date


def _items(spark, rows):
    return spark.createDataFrame(
        [(f"I{i}", *r) for i, r in enumerate(rows)], "order_item_id string, order_id string, product_id string, quantity int, unit_price double"
    )


def _orders(spark, rows):
    return spark.createDataFrame([(*r, None, None, None) for r in rows],
                                 "order_id string, customer_id string, order_date date, status string, payment_method string, shipping_city string")


def test_pairs_equal_brute_force_with_one_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(insights, "BASKET_SHARE", 40)
    rng = random.Random(2)
    baskets = {f"O{i}": {f"P{rng.randint(0, 30)}" for _ in range(rng.randint(1, 6))} for i in range(200)}
    baskets["BIG"] = {f"P{i}" for i in range(600)}
    lines = [(o, p, 1, 1.0) for o, basket in baskets.items() for p in sorted(basket)] + [("O1", next(iter(baskets["O1"])), 9, 2.0)]
    holding, together = Counter(), Counter()
    for basket in baskets.values():
        holding.update(basket)
        together.update(combinations(sorted(basket), 2))
    expected = {(a, b, n, holding[a], holding[b], round(n * len(baskets) / holding[a] / holding[b], 9)) for (a, b), n in together.items()}
    got = insights.products_bought_together(_items(spark, lines)).collect()
    assert len(got) == len(expected) and {(*r[:5], round(r["lift"], 9)) for r in got} == expected
    assert insights.products_bought_together(_items(spark, lines).limit(0)).isEmpty()


def test_retention_counts_months_over_the_end_of_a_year(spark):
    orders = _orders(spark, [
        ("O1", "A", D(2023, 11, 30)), ("O2", "A", D(2024, 1, 1)), ("O3", "B", D(2023, 11, 2)), ("O4", "B", D(2023, 11, 3)),
        ("O5", "C", D(2024, 1, 31)), ("O6", "A", None), ("O7", "B", D(2023, 1, 1)),
    ])
    items = _items(spark, [("O1", "P", 1, 1.005), ("O2", "P", 2, 5.0), ("O2", "Q", 1, 1.0), ("O3", "P", 1, 2.0), ("O4", "P", 1, 3.0),
                           ("O5", "P", 1, 7.0), ("O6", "P", 1, 99.0)])  # O7 has no line
    got = {tuple(r) for r in insights.customer_retention(orders, items).collect()}
    assert got == {(D(2023, 11, 1), 0, 2, 2, 6.01), (D(2023, 11, 1), 2, 2, 1, 11.0), (D(2024, 1, 1), 0, 1, 1, 7.0)}


def _daily(spark, revenue):
    return spark.createDataFrame([(day, 1, 2, float(v)) for day, v in revenue.items()],
                                 "order_date date, total_orders long, total_items_sold long, total_revenue double")


def test_days_without_sales_count_as_zero(spark):
    trend = insights.daily_sales_trend(_daily(spark, {D(2023, 12, 30): 7, D(2024, 1, 2): 14, D(2024, 12, 28): 1, D(2024, 12, 31): 2}))
    rows = {r["order_date"]: r for r in trend.collect()}
    assert len(rows) == 368 and min(rows) == D(2023, 12, 30)
    assert rows[D(2023, 12, 31)][1:] == (0, 0, 0.0, 3.5, None)
    assert rows[D(2024, 1, 2)]["avg_revenue_7d"] == 21 / 4 and rows[D(2024, 1, 8)]["avg_revenue_7d"] == 2
    assert rows[D(2024, 12, 28)]["revenue_year_ago"] == 7 and rows[D(2024, 12, 31)]["revenue_year_ago"] == 14
    assert insights.daily_sales_trend(_daily(spark, {D(2024, 1, 1): 1}).limit(0)).isEmpty()


def test_the_forecast_beats_last_week_and_follows_weekday_and_season(spark):
    # Made-up revenue: weekends double it, December too, and noise hides both from day to day.
    rng, first = random.Random(4), D(2022, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(1065)]
    usual = lambda day: 100 * (2 if day.weekday() > 4 else 1) * (2 if day.month == 12 else 1)
    daily = _daily(spark, {day: usual(day) * rng.uniform(0.6, 1.4) for day in days})
    rows = insights.daily_sales_forecast(daily).collect()
    assert sorted(r["order_date"] for r in rows) == [days[-1] + dt.timedelta(days=i) for i in range(1, 29)]
    assert rows[0]["mean_error"] < 0.9 * rows[0]["naive_error"]
    late = [r["expected_revenue"] / usual(r["order_date"]) for r in rows if r["order_date"] > D(2024, 12, 5)]
    assert 0.7 < sum(late) / len(late) < 1.4
    short = insights.daily_sales_forecast(_daily(spark, {D(2024, 1, 1): 5, D(2024, 1, 3): 5})).collect()
    assert len(short) == 28 and short[0]["mean_error"] is None
    assert insights.daily_sales_forecast(daily.limit(0)).isEmpty()


def _at(month, day=1):
    return dt.datetime(2024, month, day, 12, tzinfo=dt.timezone.utc)


def test_history_opens_versions_only_on_change(spark):
    def row(name, at, city="Lima", key="C1"):
        return (key, name, None, None, city, None, None, None, at)

    bronze = spark.createDataFrame([
        row("ana", _at(1)), row(" ANA", _at(1, 9)), row("ana", _at(2)), row("eva", _at(3)), row("eva", _at(5)),
        row("ana", _at(6)), row("zoe", _at(6)), row("ana", _at(6), "Bern"), row("x", _at(1), None, None), row("bo", _at(1), None, "C2"),
    ], "customer_id string, customer_name string, email string, phone string, city string, country string, signup_date string, age string, landed_at timestamp")
    got = customer_history(bronze.repartition(4)).select(
        "customer_id", "customer_name", "city", F.month("valid_from"), F.month("valid_to")).collect()
    assert sorted(map(tuple, got)) == [
        ("C1", "Ana", "Bern", 6, None), ("C1", "Ana", "Lima", 1, 3), ("C1", "Eva", "Lima", 3, 6), ("C2", "Bo", None, 1, None)]


def test_the_cleaning_log_keeps_earlier_runs(spark, data_root):
    schema = f"t_log_{uuid.uuid4().hex[:8]}"
    landed = read_landed_tables(spark, f"{data_root}/odd")
    refresh.ingest_bronze(refresh.Namespace(spark, None, schema), landed)
    first = refresh.logged_silver_transform(spark, None, schema).collect()
    spark.sql(f"DROP TABLE {schema}.cleaning_run_log")  # as a new session's catalog would have it
    second = refresh.logged_silver_transform(spark, None, schema).collect()
    assert sorted(spark.table(f"{schema}.cleaning_run_log").collect()) == sorted(first + second)
    assert [r[:3] for r in first] == [r[:3] for r in second] and len({r["run_at"] for r in first + second}) == 2
    rows_in = {r["table_name"]: r["rows_in"] for r in first}
    assert rows_in["silver_quarantine"] == landed["orders"].count() + landed["order_items"].count()


@pytest.mark.parametrize("job", ["customer_history", "customer_retention", "products_bought_together", "daily_sales_forecast"])
def test_jobs_run_on_landed_tables(spark, data_root, job):
    assert not getattr(table_loads, job)(spark, f"{data_root}/odd").isEmpty()
