"""Validate the full-table queries on sample data against SQL, brute force or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from stallbook.crosscheck import duckdb_sql
from stallbook.llm import queries
from stallbook.llm.texts import without
from tests.llm.test_simhash import close, reference_simhash
from tests.llm.test_substring_dedup import brute_force
from tests.support import reference_components, sorted_rows, rows_of


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(sample_dir):
    documents = table(sample_dir, "documents")
    return dict(zip(documents.doc_id, documents.text.fillna("")))


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.benchmark_overlaps, queries.exact_duplicates],
)
def test_query_matches_duckdb(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.register(name, table(sample_dir, name))
        expected = connection.sql(duckdb_sql(query.__name__))
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert rows_of(result) == sorted_rows(expected.fetchall())


def test_repeated_passages(spark, sample_dir, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text, spans in zip(texts, encoded, brute_force(encoded, 400)):
        removed_bytes = sum(end - start for start, end in spans)
        cleaned_digest = hashlib.sha256(without(text, spans)).hexdigest()
        expected.append((doc_id, len(text), removed_bytes, len(spans), cleaned_digest))
    assert rows_of(queries.repeated_passages(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [(value, value) for value in fingerprints.values()] + list(
        close(fingerprints.values(), 4)
    )
    expected = []
    for component in reference_components(edges):
        doc_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert rows_of(queries.near_duplicates(spark, sample_dir)) == sorted_rows(expected)


def test_packed_pieces(spark, sample_dir, texts):
    encodings = Tokenizer.from_file(queries.tokenizer_file()).encode_batch(
        list(texts.values())
    )
    tokens_by_doc = {
        doc_id: np.array([*e.ids, 0], "<u4") for doc_id, e in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    total_tokens = 0
    for piece in pieces.sort_values(["sequence_id", "offset"]).itertuples():
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(total_tokens, 1024)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.offset + piece.length <= 1024
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        total_tokens += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_rows(
    spark, large_dir, query, label, least
):
    scored = query(spark, large_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(table(large_dir, "documents").doc_id)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(table(large_dir, "labels"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, query):
    data_dir = data_root / "sf0.001"
    baseline = query(spark, str(data_dir)).toPandas()
    labels = table(data_dir, "labels")
    is_held_out = labels.doc_id.isin(baseline.doc_id[baseline.held_out])
    labels.loc[is_held_out, ["quality", "toxic"]] = (
        1 - labels.loc[is_held_out, ["quality", "toxic"]]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    table(data_dir, "documents").assign(lang="", source="").to_parquet(
        tmp_path / "documents.parquet"
    )
    pd.testing.assert_frame_equal(query(spark, str(tmp_path)).toPandas(), baseline)
