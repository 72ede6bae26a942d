import zlib

from refinery.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def _rows(spark, n=500):
    rows = [(i, "x" * (i * 37 % 400), "clash") for i in range(n)]
    return spark.createDataFrame(rows + [(7, None, "a"), (None, "é", None), (None, None, None), rows[3]], SCHEMA)


def test_places_every_row_with_gapless_positions_and_even_bytes(spark):
    out = sharding.shard_documents(_rows(spark), 8).collect()
    assert len(out) == 504
    by = {}
    for r in out:
        by.setdefault(r["shard"], []).append(r)
    assert set(by) == set(range(8))
    for rows in by.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    loads = [sum(r["size"] for r in rows) for rows in by.values()]
    assert max(loads) - min(loads) <= 400
    odd = {(r["doc_id"], r["size"], r["text_crc32"]) for r in out}
    assert (7, 1, 0) in odd and (None, 3, zlib.crc32("é".encode())) in odd and (None, 1, 0) in odd


def test_empty_table_gives_no_rows(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rebalance_edits_the_map_and_leaves_most_slots(spark, tmp_path):
    path = str(tmp_path / "map")
    rows = _rows(spark, 3000)
    first = {r["virtual_slot"]: r["shard"] for r in sharding.shard_documents(rows, 4, path).collect()}
    grown = sharding.shard_documents(rows, 5, path).collect()
    second = {r["virtual_slot"]: r["shard"] for r in grown}
    assert {r["map_version"] for r in grown} == {2}
    moved = sum(first[s] != second[s] for s in first)
    assert moved <= 0.3 * len(first)
    loads = [sum(r["size"] for r in grown if r["shard"] == k) for k in range(5)]
    assert max(loads) - min(loads) <= 1000
    assert sharding.load_slot_map(spark, path, 1).count() == sharding.SLOTS


def test_many_repeats_of_one_row_still_give_even_shards(spark):
    rows = [(i, "y" * (i % 90), "x") for i in range(2000)] + [(5, "z" * 100, "x")] * 2000
    loads, seen = {}, set()
    for r in sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 8).collect():
        loads[r["shard"]] = loads.get(r["shard"], 0) + r["size"]
        seen.add((r["shard"], r["slot"]))
    assert len(seen) == 4000 and max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values()) / 8
