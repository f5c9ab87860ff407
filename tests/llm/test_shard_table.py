from collections import Counter

import pytest

from stockledger.llm.shard_table import fill_slots, place_on_shards, shard_names, write_shards


def test_shards_own_equal_numbers_of_slots():
    owned = Counter(fill_slots(shard_names(7), 1009))
    assert set(owned) == set(range(7)) and max(owned.values()) - min(owned.values()) <= 1


def test_a_new_shard_moves_little_else():
    before, after = fill_slots(shard_names(20), 10007), fill_slots(shard_names(21), 10007)
    moved = sum(a != b and b != 20 for a, b in zip(before, after))
    assert moved < 0.05 * 10007


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_tables_that_cannot_be_filled(shards, slots):
    with pytest.raises(ValueError):
        fill_slots(shards, slots)


def test_placement_is_stable_even_and_whole(spark, odd_documents, scratch):
    names = shard_names(8)
    many = place_on_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), names)
    counts = [r["count"] for r in many.groupBy("shard").count().collect()]
    assert len(counts) == 8 and min(counts) > 2200
    again = place_on_shards(spark.range(20_000).withColumnRenamed("id", "doc_id").repartition(3), names)
    assert many.exceptAll(again).count() == 0

    placed = place_on_shards(odd_documents, names)
    assert placed.count() == odd_documents.count() and placed.where("shard is null").count() == 0
    write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == odd_documents.count()
