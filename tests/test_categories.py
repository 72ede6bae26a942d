"""Category suggestions: rules on small rows, and accuracy on products held back."""

from pyspark.sql import functions as F

from refinery.plans.categories import missing_category_suggestions, suggest_categories
from refinery.plans.retail import RetailModel
from refinery.plans.schemas import ENTITIES, text_schema


def test_only_products_without_a_category_get_one(spark):
    rows = [
        ("P1", "Red Mug", "Home", "5", "1", None), ("P2", "Blue mug", "Home", "5", "1", None), ("P3", "Red Ball", "Toys", "5", "1", None),
        ("P4", " big MUG", None, "5", "1", None), ("P5", "Ball", " ", "5", "1", None), ("P6", "Ball", None, "0", "1", None),
        ("P7", None, None, "5", "1", None), ("P8", " ", None, "5", "1", None), ("P9", "???", None, "5", "1", None), (None, "Ball", None, "5", "1", None),
    ]
    model = RetailModel.from_landed({"products": spark.createDataFrame(rows, text_schema(ENTITIES["products"][1]))} | {
        e: spark.createDataFrame([], text_schema(ENTITIES[e][1])) for e in ("customers", "orders", "order_items")
    })
    silver = model.silver_products
    home, toys = (silver.filter(F.col("product_id") == p).first()["category"] for p in ("P1", "P3"))
    got = {r[0]: (r[1], r[2]) for r in missing_category_suggestions(model.bronze_products, silver).collect()}
    assert got == {
        "P4": ("Big Mug", home), "P5": ("Ball", toys), "P7": (None, None), "P8": ("", None), "P9": ("???", home),
    }
    without = missing_category_suggestions(model.bronze_products, silver.limit(0)).collect()
    assert len(without) == 5 and all(r["suggested_category"] is None for r in without)


def test_suggestions_for_products_held_back_are_mostly_right(spark, data_root):
    products = RetailModel.from_folder(spark, f"{data_root}/sf0.1").silver_products.select("product_id", "product_name", "category").cache()
    held = F.pmod(F.xxhash64("product_id"), F.lit(5)) == 0
    known, asked = products.filter(~held), products.filter(held & (F.trim("product_name") != ""))
    commonest = known.groupBy("category").count().orderBy(F.desc("count")).first()["category"]
    found = asked.join(suggest_categories(asked, known), "product_name").agg(
        F.avg((F.col("category") != F.col("suggested_category")).cast("int")).alias("wrong"),
        F.avg((F.col("category") != commonest).cast("int")).alias("naive"),
    ).first()
    assert found["wrong"] <= found["naive"] / 2
