from collections import Counter

import pytest

from stallbook.llm.sharding import assign_shards, build_slot_table, write_shards
from stallbook.session import settings
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import LARGE_DATA_SETTINGS, final_plan, rows_of

NAMES = [f"s{i}" for i in range(20)]


def test_slot_table_is_balanced_and_independent_of_shard_order():
    table = build_slot_table(NAMES, 10_007)
    assert set(Counter(table).values()) == {500, 501}
    assert build_slot_table(NAMES[::-1], 10_007) == table


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        "stallbook.llm.sharding._preferences", lambda name, _: iter(preferences[name])
    )
    assert "".join(build_slot_table(list(preferences), 7)) == "babacca"


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(NAMES, 10_007)
    after = build_slot_table(NAMES[1:], 10_007)
    assert sum(old not in (new, "s0") for old, new in zip(before, after)) < 0.02 * len(
        before
    )


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_slot_table({"small": 1, "large": 3}, 1009)) == {
        "small": 252,
        "large": 757,
    }


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a"], 8), (NAMES, 7), ({"a": 0}, 7), (["a"], 2_000_003)],
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_every_row_by_key_hash_without_shuffle(spark, tmp_path):
    corpus = documents(spark, [*((n, "text") for n in range(300)), *EDGE_CASE_ROWS])
    sharded_df = assign_shards(
        corpus.selectExpr("*", "0 AS shard", "'x' AS slot"), NAMES[:3], slots=101
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "Exchange hashpartitioning" not in final_plan(sharded_df)
    assert sharded_df.columns == [*corpus.columns, "slot", "shard"]
    table = build_slot_table(NAMES[:3], 101)
    actual = sharded_df.selectExpr("shard", "xxhash64(doc_id)").collect()
    assert [shard for shard, _ in actual] == [
        table[key_hash % 101] for _, key_hash in actual
    ]
    assert len(actual) == corpus.count()

    write_shards(sharded_df, str(tmp_path / "out"))
    columns = ("doc_id", "text", "shard")
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), *columns) == rows_of(
        sharded_df, *columns
    )
    assert assign_shards(documents(spark, []), NAMES, slots=101).collect() == []
