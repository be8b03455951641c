import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, timestamp_seconds

from stallbook.llm import exact_dedup
from stallbook.sources.store import Store
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import rows_of


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that streams a file of (doc_id, text) and returns the finished query."""
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def run_stream(rows, **options):
        if rows:
            table = pa.table(list(zip(*rows)), names=["doc_id", "text"])
            pq.write_table(
                table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        query = exact_dedup.start_dedup(
            spark, str(input_dir), str(tmp_path / "out"), **options
        )
        query.awaitTermination()
        return query

    return run_stream


def groups(spark, tmp_path):
    groups_df = exact_dedup.duplicate_groups(spark, str(tmp_path / "out"))
    return rows_of(groups_df, "doc_id", "keep_id", "group_size", "kept")


def test_collapses_only_ascii_whitespace(spark):
    expected = {
        "a \t\n\x0b\x0c\r b": "a b",
        "\na b  ": " a b ",
        "a\xa0\x1cb": "a\xa0\x1cb",
        None: "",
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string").coalesce(
        1
    )
    actual = df.select("text", exact_dedup.normalise_whitespace(col("text"))).collect()
    assert dict(actual) == expected


def test_state_persists_across_restarts_and_crashes(spark, send, tmp_path, monkeypatch):
    query = send([(5, "a b"), (6, "a\nb"), (7, "c")])
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )

    publish = Store.publish
    for rows, before_crash in (
        ([(1, "a  b"), (8, "d")], lambda *_, **__: None),
        ([], publish),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="zero"
        ):
            patch.setattr(
                Store,
                "publish",
                lambda *a, before_crash=before_crash, **k: before_crash(*a, **k)
                or 1 / 0,
            )
            send(rows)
    send([(9, "d"), (10, "C")])

    assert groups(spark, tmp_path) == [
        (1, 1, 3, True),
        (5, 1, 3, False),
        (6, 1, 3, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 1, True),
    ]
    duplicates = (
        Store(spark, str(tmp_path / "out"))
        .read(exact_dedup.OCCURRENCES_TABLE)
        .filter("is_copy")
    )
    assert rows_of(duplicates, "doc_id", "first_id") == [(1, 5), (6, 5), (9, 8)]


def test_hash_collisions_do_not_merge_distinct_texts(spark, send, tmp_path):
    def constant_digest(text):
        return least(length(text), lit(0))

    send([(1, "ab"), (2, "cd"), (3, "ab")], digest=constant_digest)
    send([(4, "cd"), (5, ""), (6, "ab")], digest=constant_digest)
    assert [row[:3] for row in groups(spark, tmp_path)] == [
        (1, 1, 3),
        (2, 2, 2),
        (3, 1, 3),
        (4, 2, 2),
        (5, 5, 1),
        (6, 1, 3),
    ]


def test_restart_with_clock_skew_preserves_first_id(spark, send, tmp_path, monkeypatch):
    send([(5, "a")])
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    send([(1, "a")])
    occurrences = Store(spark, str(tmp_path / "out")).read(
        exact_dedup.OCCURRENCES_TABLE
    )
    assert rows_of(occurrences, "doc_id", "first_id", "is_copy") == [
        (1, 5, True),
        (5, 5, False),
    ]


def test_processes_backlog_in_batches_with_special_characters_in_filenames(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "backlog"
    input_dir.mkdir()
    for doc_id, name in enumerate(["part[1]", "{a,b}", "50% + more"]):
        pq.write_table(
            pa.table({"doc_id": [doc_id], "text": ["a"]}), input_dir / f"{name}.parquet"
        )
    monkeypatch.setattr(exact_dedup, "scratch_folder", lambda *_: str(tmp_path / "out"))

    duplicates = exact_dedup.find_duplicates(spark, str(input_dir))
    assert rows_of(duplicates, "doc_id", "keep_id", "group_size") == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
    ]
    assert Store(spark, str(tmp_path / "out")).notes["batch"] == 2


def test_drop_duplicates_keeps_one_row_per_text(spark):
    long_text = "word " * 200_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text + "\na"),
        (None, "one  id"),
    ]
    deduplicated = exact_dedup.drop_duplicates(documents(spark, rows))
    assert deduplicated.columns == documents(spark, rows).columns
    assert rows_of(deduplicated, "doc_id", "file") == [
        (doc_id, "file") for doc_id in (1, 2, 9001, 9003, 9004, 9005, 9005, None)
    ]


def test_drop_duplicates_handles_empty_input(spark):
    assert exact_dedup.drop_duplicates(documents(spark, [])).collect() == []
