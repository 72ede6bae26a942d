"""Categories for products that landed without one, learned from the names of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.profiling import UNICODE_SPACE
from refinery.plans import cleaning as C
from refinery.plans import silver

# How often a word counts as seen in a category before any product is looked at.
UNSEEN = 0.1


def _words(df: DataFrame) -> DataFrame:
    """``df`` with one row for each distinct ``word`` of ``product_name``."""
    words = F.array_distinct(F.split(F.lower("product_name"), r"[^\p{L}\p{N}]+"))
    return df.withColumn("word", F.explode(words)).filter("word != ''")


def suggest_categories(names: DataFrame, products: DataFrame) -> DataFrame:
    """The likeliest category of each distinct ``product_name``, by how often ``products`` of each use its words.

    Only categories that share a word with the name compete; without any, the
    commonest category is suggested.  Blank names get none.
    """
    sizes = products.groupBy("category").agg(F.count("*").alias("size"))
    seen = _words(products.select("product_name", "category")).groupBy("word", "category").agg(F.count("*").alias("n"))
    distinct = names.select("product_name").filter(~F.col("product_name").rlike(f"^{UNICODE_SPACE}*$")).distinct()
    asked = _words(distinct)
    known = asked.join(seen.select("word").distinct(), "word", "left_semi").groupBy("product_name").agg(F.count("*").alias("known"))
    evidence = asked.join(seen, "word").groupBy("product_name", "category").agg(F.sum(F.log(F.col("n") / UNSEEN + 1)).alias("evidence"))
    # Naive Bayes: the category's size, and for each known word its share of that category's products.
    score = F.log("size") + F.col("evidence") + F.col("known") * F.log(UNSEEN / (F.col("size") + 2 * UNSEEN))
    best = (
        evidence.join(known, "product_name").join(sizes, "category").withColumn("score", F.round(score, 9))
        .groupBy("product_name").agg(F.max_by("category", F.struct("score", "category")).alias("best"))
    )
    commonest = sizes.agg(F.max_by("category", F.struct("size", "category"))).scalar()
    return distinct.join(best, "product_name", "left").select("product_name", F.coalesce("best", commonest).alias("suggested_category"))


def missing_category_suggestions(bronze_products: DataFrame, silver_products: DataFrame) -> DataFrame:
    """A category for each product that cleaning drops only because it has none."""
    dropped = silver.dedupe_products(bronze_products).filter(
        C.price_keeps_row(C.clean_product_price("price")) & ~C.category_keeps_row(C.clean_category("category"))
    ).select("product_id", C.clean_product_name("product_name").alias("product_name"))
    return dropped.join(suggest_categories(dropped, silver_products), "product_name", "left").select(
        "product_id", "product_name", "suggested_category"
    )
