"""Placing records into shards of near-equal bytes through fixed virtual slots.

Records hash into a fixed number of slots.  Only the bytes and rows of each
slot are aggregated; a small table then maps slots to shards.  Growing or
evening out the shards edits that table, so a rebalance moves whole slots and
leaves every other record where it was.  All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import materialize, scratch_folder

SLOTS = 4096

MAP_SCHEMA = "virtual_slot int, shard int, slot_bytes long, slot_rows long, first_slot long, version int"


def record_slots(records: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """``key``, ``size``, ``text_crc32`` and ``virtual_slot`` of every record.

    ``size`` is the UTF-8 length of the text plus 1; a missing text counts as
    an empty one.  The slot hashes the key with the text's checksum, so rows
    that repeat one key (or have none) still spread over the slots.  Rows that
    repeat both are numbered within each part of the input, and the number
    counts too.
    """
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = records.select(
        F.col(key),
        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"),
        crc.alias("text_crc32"), F.spark_partition_id().alias("_part"),
    )
    repeat = F.row_number().over(Window.partitionBy(key, "text_crc32", "_part").orderBy("size"))
    slot = F.pmod(F.xxhash64(key, "text_crc32", "_repeat"), F.lit(slots)).cast("int")
    return rows.withColumn("_repeat", repeat).select(key, "size", "text_crc32", slot.alias("virtual_slot"))


def plan_slot_map(placed: DataFrame, shards: int, slots: int = SLOTS, previous: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map with near-equal bytes; one row per slot, empty slots included.

    Without ``previous`` every slot is dealt out, the heaviest first, each to
    the shard with the fewest bytes so far.  With ``previous`` a slot keeps its
    shard as long as the shard's kept slots fit in an equal share, and only
    the rest are dealt out again; the version number grows by one.
    The work is on one row per slot, a fixed number however large the corpus.
    """
    spark = placed.sparkSession
    load = placed.groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))
    load = (
        spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
        .join(load, "virtual_slot", "left").na.fill(0, ["slot_bytes", "slot_rows"])
    )
    if previous is None:
        load = load.select("*", F.lit(None).cast("int").alias("kept"), F.lit(1).alias("version"))
    else:
        load = load.join(previous.select("virtual_slot", "shard", "version"), "virtual_slot", "left")
        filled = F.sum("slot_bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
        share = F.sum("slot_bytes").over(Window.partitionBy()) / shards
        fits = (F.col("shard") < shards) & (filled <= share)
        load = load.select(
            "virtual_slot", "slot_bytes", "slot_rows",
            F.when(fits, F.col("shard")).alias("kept"),
            (F.max("version").over(Window.partitionBy()) + 1).alias("version"),
        )

    entry = F.struct(
        (-F.col("slot_bytes")).alias("order"), "virtual_slot", "slot_bytes", "slot_rows", "kept", "version"
    )
    one = load.agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    start = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(
            "entries", F.lit(0).cast("long"),
            lambda total, e: total + F.when(e.kept == s, e.slot_bytes).otherwise(F.lit(0)),
        ),
    )

    def deal(state, e):
        lightest = (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int")
        shard = F.coalesce(e.kept, lightest)
        added = F.when(e.kept.isNull(), e.slot_bytes).otherwise(F.lit(0))
        return F.struct(
            F.transform(state.loads, lambda x, i: F.when(i == shard, x + added).otherwise(x)).alias("loads"),
            F.concat(state.dealt, F.array(shard)).alias("dealt"),
        )

    state = F.struct(F.col("loads"), F.expr("cast(array() as array<int>)").alias("dealt"))
    dealt = F.aggregate("entries", state, deal, lambda s: s.dealt)
    mapped = (
        one.withColumn("loads", start).withColumn("dealt", dealt)
        .select(F.explode(F.arrays_zip("entries", "dealt")).alias("x"))
        .select("x.entries.*", F.col("x.dealt").alias("shard"))
    )
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return mapped.select(
        "virtual_slot", "shard", "slot_bytes", "slot_rows",
        F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("first_slot"), "version",
    )


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add one version of the map to the map table at ``path``; earlier versions stay."""
    slot_map.coalesce(1).write.mode("append").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the map, the newest by default."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.filter(F.col("version") == version)


def assign_shards(placed: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """``shard`` of every record and its gapless position ``slot`` in the shard, from 0.

    The position is the first position of the record's virtual slot plus its
    rank inside that slot, so no task ever sorts a whole shard.
    """
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size"))
    # The map has one row per virtual slot, whatever the corpus: safe to broadcast.
    return (
        placed.withColumn("rank", rank)
        .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_slot", "version")), "virtual_slot")
        .withColumn("slot", F.col("first_slot") + F.col("rank") - 1)
        .drop("rank", "first_slot")
    )


def shard_documents(documents: DataFrame, shards: int = 8, map_path: str | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Null texts count as empty, repeated rows are placed one by one, an empty
    table gives no rows, and other columns of the input are ignored.  The map
    is saved at ``map_path`` (a new folder of the shared folder by default);
    where that table exists already, its newest version is rebalanced.
    """
    spark = documents.sparkSession
    placed = materialize(record_slots(documents, "doc_id", "text"), "record-slots")
    previous = None
    if map_path is not None and _exists(spark, map_path):
        previous = load_slot_map(spark, map_path)
    map_path = map_path or scratch_folder(spark, "slot-map")
    save_slot_map(plan_slot_map(placed, shards, previous=previous), map_path)
    return assign_shards(placed, load_slot_map(spark, map_path), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
