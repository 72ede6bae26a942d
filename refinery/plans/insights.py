"""Analyses of buying behaviour: products bought together, retention, the daily trend and its forecast.

All start from silver tables or from the daily summary.  Tables of days are
small whatever the number of sales, since a calendar has few days, so their
windows run in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.numbers import money
from refinery.plans.gold import order_facts

BASKET_SHARE = 500


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how far above chance they do.

    ``lift`` is the number of orders with both, divided by what it would be if
    the products were bought independently.  ``product_a`` comes first in the
    alphabet, so a pair appears once.
    """
    baskets = items.select("order_id", "product_id").distinct()
    # A very large order is cut into parts; each is paired with the whole order in a task of its own.
    size = F.count("*").over(Window.partitionBy("order_id"))
    sized = baskets.withColumn("parts", F.ceil(size / BASKET_SHARE).cast("int"))
    left = sized.select(
        "order_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), "parts").alias("part")
    )
    right = sized.select(
        "order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = left.join(right, ["order_id", "part"]).filter("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                                 f"product_{side}")
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * all_orders / (F.col("orders_a") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many customers buy again in each month after that of their first order, and for how much.

    One row per ``cohort_month`` and ``months_since`` in which the cohort bought
    anything.  Orders without a date don't count.
    """
    month = F.trunc("order_date", "month").alias("month")
    per_month = order_facts(orders, items).filter("order_date IS NOT NULL").groupBy("customer_id", month).agg(
        F.sum("amount").alias("amount")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    sizes = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    groups = per_month.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), money(F.sum("amount")).alias("revenue")
    )
    return groups.withColumn("cohort_size", sizes).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
    )


def every_day(daily: DataFrame) -> DataFrame:
    """The daily summary with a row of zeros for each day without sales between its first and last day."""
    following = F.lead("order_date").over(Window.orderBy("order_date"))
    until = F.coalesce(F.date_sub(following, 1), "order_date")
    days = daily.withColumn("until", until).withColumn("day", F.explode(F.sequence("order_date", "until")))

    def of_day(name: str) -> Column:
        return F.when(F.col("day") == F.col("order_date"), F.col(name)).otherwise(F.lit(0)).alias(name)

    return days.select(F.col("day").alias("order_date"), *map(of_day, ("total_orders", "total_items_sold", "total_revenue")))


def daily_sales_trend(daily: DataFrame) -> DataFrame:
    """Daily sales without gaps, with the mean of seven days and the same weekday a year earlier.

    ``avg_revenue_7d`` covers the day and the six before it, as far as there are
    any.  ``revenue_year_ago`` is that of 364 days earlier, NULL before the
    first day.
    """
    days = Window.orderBy("order_date")
    return every_day(daily).select(
        "order_date", "total_orders", "total_items_sold", "total_revenue",
        F.avg("total_revenue").over(days.rowsBetween(-6, 0)).alias("avg_revenue_7d"),
        F.lag("total_revenue", 364).over(days).alias("revenue_year_ago"),
    )


def predicted_revenue(daily: DataFrame, origins: DataFrame, horizon: int = 28) -> DataFrame:
    """Revenue of the ``horizon`` days after each ``origin``, from the days up to it alone.

    The usual revenue of the last four weeks is multiplied by what the weekday
    makes of a day and by how the season moved over the same days a year
    earlier.  Usual means the median, and neither factor goes beyond threefold,
    since single bulk orders can outweigh months of sales.  Without a year of
    history the season counts as unchanged.  ``last_week`` is the latest revenue
    known of the same weekday.
    """
    days, weekday = Window.orderBy("order_date"), Window.partitionBy(F.weekday("order_date")).orderBy("order_date")
    usual = F.percentile_approx("total_revenue", 0.5)
    features = every_day(daily).select(
        "order_date", "total_revenue",
        usual.over(days.rowsBetween(-27, 0)).alias("level"),
        usual.over(days.rowsBetween(-55, 0)).alias("long_level"),
        usual.over(weekday.rowsBetween(-7, 0)).alias("weekday_level"),
        usual.over(days.rowsBetween(-3, 3)).alias("around"),
    )

    def known(day: Column, name: str, *columns: str) -> DataFrame:
        return features.select(F.col("order_date").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    asked = origins.select("origin", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    asked = asked.select(
        "origin", F.date_add("origin", "ahead").alias("order_date"),
        F.date_add("origin", F.col("ahead") - 7 * F.ceil(F.col("ahead") / 7).cast("int")).alias("same"),
        F.date_sub("origin", 364).alias("then"), F.date_add("origin", F.col("ahead") - 364).alias("season"),
    )
    day = F.col("order_date")
    joined = (
        asked.join(known(day, "origin", "level", "long_level"), "origin")
        .join(known(day, "same", "weekday_level", "total_revenue"), "same", "left")
        .join(known(day, "then", "level"), "then", "left").join(known(day, "season", "around"), "season", "left")
    )

    def factor(value: str, compared_with: str) -> Column:
        ratio = F.coalesce(F.try_divide(value, compared_with), F.lit(1.0))
        return F.least(F.greatest(ratio, F.lit(1 / 3)), F.lit(3.0))

    forecast = F.col("origin_level") * factor("same_weekday_level", "origin_long_level") * factor("season_around", "then_level")
    return joined.select("origin", "order_date", forecast.alias("forecast"), F.col("same_total_revenue").alias("last_week"))


def daily_sales_forecast(daily: DataFrame, horizon: int = 28, tries: int = 13) -> DataFrame:
    """Revenue expected on each of the ``horizon`` days after the last day with sales.

    The same forecast is tried on up to ``tries`` earlier periods of that
    length.  ``mean_error`` is how far it was off on average, ``naive_error``
    how far the same weekday's last known revenue was; both are NULL with less
    than two periods of history.  No sales give no rows.
    """
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).filter("last IS NOT NULL")
    turn = F.explode(F.sequence(F.lit(0), F.lit(tries))).alias("turn")
    origins = span.select("first", "last", turn).select("first", "turn", F.date_sub("last", F.col("turn") * horizon).alias("origin"))
    tried = predicted_revenue(daily, origins.filter("turn > 0 AND origin >= first").select("origin"), horizon)
    known = tried.join(every_day(daily).select("order_date", "total_revenue"), "order_date")

    def error(column: str) -> Column:
        return known.agg(F.avg(F.abs(F.col(column) - F.col("total_revenue")))).scalar()

    return predicted_revenue(daily, origins.filter("turn = 0").select("origin"), horizon).select(
        "order_date", F.round("forecast", 2).alias("expected_revenue"),
        error("forecast").alias("mean_error"), error("last_week").alias("naive_error"),
    )
