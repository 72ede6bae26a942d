"""Rows and files that are easily lost on the way in."""

import uuid

import pytest
from pyspark.sql import functions as F

from refinery.plans import gold
from refinery.sources.files import csv_ingest, landing_inventory

SCHEMA = "product_id string, product_name string, category string"


def _read(spark, path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return [tuple(r) for r in csv_ingest(spark, str(path), SCHEMA).collect()]


def test_quoted_fields_keep_their_exact_text(spark, tmp_path):
    text = 'product_id,product_name,category\nP1,"5"" lamp, big",x\nP2,"two\nlines", y\n'
    assert _read(spark, tmp_path / "a.csv", text) == [("P1", '5" lamp, big', "x"), ("P2", "two\nlines", " y")]


@pytest.mark.parametrize("header", ["product_id,category,product_name", "product_id,product_name,category,batch"])
def test_other_headers_are_an_error(spark, tmp_path, header):
    with pytest.raises(Exception, match="CSV header"):
        _read(spark, tmp_path / "b.csv", header + "\nP1,a,b,c\n")


def test_inventory_lists_every_direct_file(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    for name in ("a.csv", "_x.csv", ".h.csv", "day=1/b.csv"):
        (tmp_path / name).write_text("abc")
    rows = {tuple(r) for r in landing_inventory(spark, str(tmp_path)).collect()}
    assert rows == {("a.csv", 3), ("_x.csv", 3), (".h.csv", 3)}


def test_approximate_orders_of_small_groups_are_nearly_exact(spark):
    groups = 2000
    items = spark.range(groups * 99).select(
        F.concat(F.lit("P"), F.col("id") % groups).alias("product_id"), F.concat(F.lit("O"), "id").alias("order_id"),
        F.lit(1).alias("quantity"), F.lit(1.0).alias("unit_price"),
    )
    products = items.select("product_id", F.lit("n").alias("product_name"), F.lit("c").alias("category")).distinct()
    out = gold.approx_product_sales(items, products)
    assert out.filter(F.abs(F.col("total_orders") - 99) > 2).isEmpty() and out.count() == groups
