"""Table-writing jobs: full refresh, reruns, environments, landing folders and CSV landings."""

import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from refinery.plans import reference_sql as R
from refinery.plans import refresh
from refinery.plans.retail import ALL_TABLES, read_landed_tables
from refinery.plans.schemas import ENTITIES
from refinery.sources.files import read_landed
from tests.compare import duck_connection, rows_of_duck


def _namespace(prefix):
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    return name, tempfile.mkdtemp(prefix="refinery-ns-") + f"/{name}.db"


def test_full_refresh_twice_gives_the_same_tables(spark, data_root):
    path = f"{data_root}/sf0.001"
    schema, location = _namespace("t_full")
    first = {r.table_name: r.n_rows for r in refresh.full_refresh_from_folder(spark, path, None, schema, location).collect()}
    second = {r.table_name: r.n_rows for r in refresh.full_refresh_from_folder(spark, path, None, schema, location).collect()}
    assert set(first) == set(ALL_TABLES) and first == second
    expected = dict(rows_of_duck(duck_connection(path), R.FULL_REFRESH_SQL, ["table_name", "n_rows"]))
    assert first == expected
    stored = {r.table_name: r.n_rows for r in refresh.stage_counts_from_tables(spark, None, schema).collect()}
    assert stored == first
    stamps = spark.table(f"`{schema}`.`gold_daily_sales`").agg(F.count_distinct("gold_timestamp")).first()[0]
    assert stamps == 1


def test_environments_do_not_share_tables(spark, data_root):
    dev, dev_loc = _namespace("t_dev")
    prod, prod_loc = _namespace("t_prod")
    refresh.full_refresh_from_folder(spark, f"{data_root}/sf0.001", None, dev, dev_loc)
    refresh.full_refresh_from_folder(spark, f"{data_root}/odd", None, prod, prod_loc)
    n_dev = spark.table(f"`{dev}`.`bronze_orders`").count()
    n_prod = spark.table(f"`{prod}`.`bronze_orders`").count()
    assert n_dev == spark.read.parquet(f"{data_root}/sf0.001/raw_orders.parquet").count()
    assert n_prod == spark.read.parquet(f"{data_root}/odd/raw_orders.parquet").count()


def test_silver_transform_reads_back_its_own_parents(spark, data_root):
    path = f"{data_root}/odd"
    schema, location = _namespace("t_silver")
    ns = refresh.Namespace(spark, None, schema, location)
    refresh.ingest_bronze(ns, read_landed_tables(spark, path))
    got = {r.table_name: r.n_rows for r in refresh.silver_transform(spark, None, schema).collect()}
    expected = dict(rows_of_duck(duck_connection(path), R.SILVER_TRANSFORM_SQL, ["table_name", "n_rows"]))
    assert got == expected


def test_landing_setup_lists_files_and_accepts_empty_folders(spark, data_root):
    schema, location = _namespace("t_landing")
    assert refresh.landing_setup(spark, None, schema, location=location).count() == 0
    landing = location + "/landing"
    for t in ("raw_orders", "raw_products"):
        shutil.copyfile(f"{data_root}/sf0.001/{t}.parquet", f"{landing}/{t}.parquet")
    os.makedirs(f"{landing}/archive", exist_ok=True)
    shutil.copyfile(f"{data_root}/sf0.001/raw_customers.parquet", f"{landing}/archive/old.parquet")
    rows = {r.file_name: r.size_bytes for r in refresh.landing_setup(spark, None, schema, location=location).collect()}
    assert rows == {f"{t}.parquet": os.path.getsize(f"{landing}/{t}.parquet") for t in ("raw_orders", "raw_products")}


def test_csv_landing_round_trip_keeps_text_exactly(spark, data_root):
    src = spark.read.parquet(f"{data_root}/odd/raw_products.parquet")
    fields = ENTITIES["products"][1]
    # Empty strings cannot survive CSV (they read back as NULL), so they are left out here.
    rows = src.filter(" AND ".join(f"({c} IS NULL OR {c} <> '')" for c in fields)).select(*fields)
    out = tempfile.mkdtemp(prefix="refinery-csv-") + "/products"
    (rows.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_landed(spark, out, fields, fmt="csv")
    assert back.select(*fields).exceptAll(rows).count() == 0
    assert rows.exceptAll(back.select(*fields)).count() == 0
    assert back.filter(F.col("landed_at").isNull()).count() == 0


@pytest.mark.parametrize("entity", list(ENTITIES))
def test_bronze_ingest_replaces_the_table(spark, data_root, entity):
    schema, location = _namespace("t_bronze")
    ns = refresh.Namespace(spark, None, schema, location)
    landed = read_landed_tables(spark, f"{data_root}/sf0.001")
    n1 = refresh.ingest_bronze(ns, landed, entities=[entity])[f"bronze_{entity}"]
    n2 = refresh.ingest_bronze(ns, landed, entities=[entity])[f"bronze_{entity}"]
    assert n1 == n2 == ns.read(f"bronze_{entity}").count() == landed[entity].count()
