from collections import defaultdict
from pathlib import Path

import pytest

from stallbook.schema import DIM_SELLER
from stallbook.sources import catalog, files
from stallbook.sources.store import Store
from tests.markets import make_df
from tests.support import rows_of


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "k string, v int").coalesce(1)


def open_latest(store):
    return Store(store.spark, store.root)


def data_files(store):
    return set(Path(store.root.removeprefix("file:")).rglob("*.parquet"))


def test_tables_become_visible_atomically_on_publish(spark, store):
    store.append("a", make_key_value_df(spark, ("x", 1)))
    store.append("b", make_key_value_df(spark, ("y", 2)))
    assert "a" not in open_latest(store)
    store.publish(note="kept")
    reader = open_latest(store)
    assert (rows_of(reader.read("a")), rows_of(reader.read("b"))) == (
        [("x", 1)],
        [("y", 2)],
    )
    assert reader.notes == {"note": "kept"}


def test_reader_has_snapshot_isolation(spark, store):
    store.append("t", make_key_value_df(spark, ("x", 1)))
    store.publish()
    reader = open_latest(store)
    store.append("t", make_key_value_df(spark, ("y", 2)))
    assert store.extends(reader, "t")
    assert rows_of(store.read("t", since=reader)) == [("y", 2)]
    store.replace("t", make_key_value_df(spark, ("z", 3)))
    store.publish()
    assert not store.extends(reader, "t")
    assert rows_of(reader.read("t")) == rows_of(store.at(1).read("t")) == [("x", 1)]


def test_store_opens_latest_version(store):
    for version in range(1, 20):
        store.publish()
        assert open_latest(store).version == version


def test_conflicting_publish_is_rejected(store):
    concurrent_writer = open_latest(store)
    store.publish(winner="first")
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(winner="second")
    assert open_latest(store).notes == {"winner": "first"}


def test_empty_table_has_declared_schema_and_rejects_type_mismatches(spark, store):
    store.create(DIM_SELLER)
    empty_df = store.read(DIM_SELLER.name)
    assert empty_df.isEmpty()
    assert empty_df.dtypes == [(field.name, field.type) for field in DIM_SELLER.fields]
    with pytest.raises(TypeError, match="seller_zip_code_prefix"):
        store.append(
            DIM_SELLER.name, spark.sql("SELECT 's', '1', 'c'").toDF(*DIM_SELLER.columns)
        )


def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    store.append("t", make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    untouched_files = store.append("t", make_key_value_df(spark, ("c", 1))).inputFiles()
    store.upsert("t", make_key_value_df(spark, ("a", 2), (None, 2), ("d", 2)), ["k"])
    store.upsert("t", make_key_value_df(spark, ("d", 3)), ["k"])
    assert rows_of(store.read("t")) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 3),
        (None, 2),
    ]
    assert set(untouched_files) < set(store.read("t").inputFiles())


def test_scratch_table_files_are_cleaned_up(spark, store):
    with store.scratch(make_key_value_df(spark, ("x", 1))) as df:
        assert rows_of(df) == [("x", 1)]
    assert not data_files(store)


def test_discard_removes_unpublished_files_only(spark, store):
    store.append("t", make_key_value_df(spark, ("x", 1)))
    store.publish()
    published_files = data_files(store)
    store.replace("t", make_key_value_df(spark, ("y", 2)))
    store.discard()
    assert rows_of(store.read("t")) == [("x", 1)]
    assert data_files(store) == published_files


def test_drop_removes_only_files_written_by_current_run(spark, store, monkeypatch):
    store.append("old", make_key_value_df(spark, ("x", 1)))
    store.publish()
    previous_run_files = data_files(store)
    monkeypatch.setattr(files, "_own_folders", defaultdict(set))
    current_run = open_latest(store)
    current_run.append("new", make_key_value_df(spark, ("y", 2)))
    current_run.drop("old", "new", "absent")
    assert "old" not in open_latest(store)
    assert data_files(store) == previous_run_files


def test_branch_changes_do_not_affect_source_store(spark, store, tmp_path):
    store.append("t", make_key_value_df(spark, ("x", 1)))
    store.publish()
    branch = store.branch(str(tmp_path / "branch"))
    assert not data_files(branch)
    branch.upsert("t", make_key_value_df(spark, ("x", 2)), ["k"])
    branch.drop("t")
    assert rows_of(open_latest(store).read("t")) == [("x", 1)]


def test_drop_preserves_files_shared_with_branch(spark, store, tmp_path):
    store.append("t", make_key_value_df(spark, ("x", 1)))
    store.publish()
    branch = store.branch(str(tmp_path / "branch"))
    store.drop("t")
    assert rows_of(branch.read("t")) == [("x", 1)]


def test_rejected_rows_are_stored_outside_table_directory(spark, store):
    df = make_key_value_df(spark, ("x", 1), ("y", -1)).selectExpr(
        "*", "if(v < 0, 'negative', NULL) AS reason"
    )
    store.append_screened("t", "rejects", df)
    for name, key in (("t", "x"), ("rejects", "y")):
        raw_df = spark.read.parquet(f"{store.root}/{name}", recursiveFileLookup=True)
        assert rows_of(raw_df, "k") == rows_of(store.read(name), "k") == [(key,)]


def test_fingerprint_detects_file_changes(spark, tmp_path):
    def get_fingerprint():
        return files.fingerprint(spark, [str(tmp_path)])

    (tmp_path / "a.csv").write_text("1")
    fingerprints = [get_fingerprint()]
    assert get_fingerprint() == fingerprints[0]
    (tmp_path / "a.csv").write_text("12")
    fingerprints.append(get_fingerprint())
    (tmp_path / "day=2").mkdir()
    (tmp_path / "day=2/b.csv").write_text("1")
    assert len({*fingerprints, get_fingerprint()}) == 3


def test_catalog_exposes_new_load_only_after_registration(spark, store):
    def load_sellers(*rows):
        store.replace(DIM_SELLER.name, make_df(spark, DIM_SELLER, rows))
        store.publish()
        catalog.create_tables(store, "shop", [DIM_SELLER])

    def read_seller_ids():
        return rows_of(spark.table("shop.dim_seller"), "seller_id")

    load_sellers(("s1", 1))
    assert read_seller_ids() == []
    catalog.register_tables(store, "shop", [DIM_SELLER])
    load_sellers(("s2", 2))
    assert read_seller_ids() == [("s1",)]
    catalog.register_tables(store, "shop", [DIM_SELLER])
    assert read_seller_ids() == [("s2",)]

    catalog.drop_tables(spark, "shop", [DIM_SELLER])
    assert not spark.catalog.tableExists("shop.dim_seller")
    assert store.read(DIM_SELLER.name).count() == 1


def test_catalog_excludes_superseded_files_in_active_directory(spark, store):
    sellers = spark.range(2, numPartitions=2).selectExpr("string(id)", "1", "'old'")
    store.append(DIM_SELLER.name, sellers.toDF(*DIM_SELLER.columns))
    store.upsert(
        DIM_SELLER.name, make_df(spark, DIM_SELLER, [("0", 1, "new")]), DIM_SELLER.key
    )
    store.publish()
    catalog.create_tables(store, "mended", [DIM_SELLER])
    catalog.register_tables(store, "mended", [DIM_SELLER])
    assert rows_of(spark.table("mended.dim_seller")) == [
        ("0", 1, "new"),
        ("1", 1, "old"),
    ]


def test_rejects_sql_injection_in_database_name(store):
    with pytest.raises(ValueError, match="database name"):
        catalog.create_tables(store, "shop LOCATION '/'", [DIM_SELLER])


def test_single_file_fingerprint_runs_no_spark_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark), "read", None)
    file, fingerprints = tmp_path / "feed.csv", []
    for text in ("one", "one more"):
        file.write_text(text)
        fingerprints += [files.fingerprint(spark, [str(file)]) for _ in range(2)]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]
