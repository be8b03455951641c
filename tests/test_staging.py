"""All records in these tests, including the malformed ones, are synthetic."""

import pytest

from stallbook.plans import staging
from stallbook.schema import CSV_RECORDS, FEEDS, REVIEWS
from stallbook.sources.store import Store
from tests.markets import records, write_market
from tests.support import rows_of

SELLER_RECORDS = {
    "s1,2,town,AA": "repeated_key",
    "s1,01,town,AA": None,
    "s1,1,town,AA": "repeated_key",
    "s2,1,town,AAA": "too_long",
    "s2,9,town,AA": None,
    "s3,abc,town,AAA": "unparsable",
    r"\N,1,town,AA": "null_key",
    "s4,1,town": "ragged",
}


def delivery(folder, **records_by_feed):
    return write_market(folder, {CSV_RECORDS: records(records_by_feed)})


def test_load_stages_or_quarantines_every_record_and_is_idempotent(spark, tmp_path):
    input_dir = delivery(tmp_path / "in", sellers=list(SELLER_RECORDS), coupons=["a,b"])
    first_run = staging.load_staging(
        spark, input_dir, "weekly", str(tmp_path / "staging")
    )
    rerun = staging.load_staging(spark, input_dir, "weekly", str(tmp_path / "staging"))

    assert rerun.version == first_run.version
    sellers = spark.table("weekly.sellers")
    assert rows_of(sellers) == [("s1", 1, "town", "AA"), ("s2", 9, "town", "AA")]
    assert dict(rows_of(spark.table("weekly.quarantine"), "record_text", "reason")) == {
        text: reason for text, reason in SELLER_RECORDS.items() if reason
    }
    summary = {
        feed: counts for feed, *counts in staging.staging_account(rerun).collect()
    }
    assert summary == {feed.name: [0] * 7 for feed in FEEDS} | {
        "sellers": [8, 1, 1, 1, 1, 2, 2]
    }


def test_load_is_atomic_when_one_feed_fails(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "staging")
    staging.load_staging(
        spark, delivery(tmp_path / "a", sellers=["old,1,,"]), "partial", location
    )
    original_store_records = staging.store_records

    def fail_on_reviews(store, feed, validated):
        if feed is REVIEWS:
            raise OSError("disk full")
        original_store_records(store, feed, validated)

    new_input_dir = delivery(tmp_path / "b", sellers=["new,1,,"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(staging, "store_records", fail_on_reviews)
        staging.load_staging(spark, new_input_dir, "partial", location)
    assert rows_of(spark.table("partial.sellers"), "seller_id") == [("old",)]
    assert rows_of(Store(spark, location).read("sellers"), "seller_id") == [("old",)]

    staging.load_staging(spark, new_input_dir, "partial", location)
    assert rows_of(spark.table("partial.sellers"), "seller_id") == [("new",)]


def test_drop_staging_preserves_quarantine_and_input(spark, tmp_path):
    input_dir = delivery(tmp_path / "in", sellers=["s1,1,,", "broken"])
    staged = staging.load_staging(spark, input_dir, "dropped")
    for _ in range(2):
        staging.drop_staging(staged, "dropped")

    assert not spark.catalog.tableExists("dropped.sellers")
    assert rows_of(spark.table("dropped.quarantine"), "record_text") == [("broken",)]
    with pytest.raises(FileNotFoundError):
        staging.open_staging(spark, staged.root)
    assert (
        staging.stage_delivery(spark, input_dir, staged.root).read("sellers").count()
        == 1
    )
