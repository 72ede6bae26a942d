"""Customers as people: which ids belong to one person, and how valuable each customer is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.components import linked_groups
from refinery.operators.profiling import UNICODE_SPACE
from refinery.operators.ranking import with_rank_score
from refinery.plans.cleaning import clean_email

PHONE_DIGITS = 10


def customer_identities(customers: DataFrame, folder: str) -> DataFrame:
    """Every customer id with the person it belongs to: the first id that shared emails and phones lead to.

    All landed copies of a customer count.  Emails are compared as cleaned and
    phones by their last ten digits; blank emails and shorter numbers link
    nobody.  Steps are stored under ``folder``.
    """
    known = customers.filter("customer_id IS NOT NULL")
    email, digits = clean_email("email"), F.regexp_replace("phone", "[^0-9]", "")
    values = F.array(
        F.when(~email.rlike(f"^{UNICODE_SPACE}*$"), F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone:"), F.right(digits, F.lit(PHONE_DIGITS)))),
    )
    held = known.select(F.col("customer_id").alias("id"), F.explode(values).alias("value")).filter("value IS NOT NULL").distinct()
    groups = linked_groups(held, folder)
    people = (
        known.select("customer_id").distinct().join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("group", "customer_id").alias("person_id"))
    )
    sizes = groups.groupBy(F.col("group").alias("person_id")).agg(F.count("*").alias("n"))
    return people.join(sizes, "person_id", "left").select(
        "customer_id", "person_id", F.coalesce("n", F.lit(1)).cast("long").alias("n_customer_ids")
    )


def customer_value_scores(customer_sales: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer bought, from 1 to 5 against all other customers.

    A customer whose orders all lack a date counts as the least recent.
    """
    scores = {"recency_score": "last_order_date", "frequency_score": "total_orders", "monetary_score": "total_spent"}
    scored = customer_sales.select("customer_id", *scores.values())
    for name, column in scores.items():
        scored = with_rank_score(scored, column, name)
    return scored.select("customer_id", *scores)
