"""Tests for the corpus pipeline. All documents, including the low-quality ones, are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stallbook.llm.queries import tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_classifiers import junk

_RNG = random.Random(12)
QUESTION = prose(_RNG, 15).rstrip(",.")
CLEAN = {n: prose(_RNG, _RNG.randint(100, 300)) for n in range(1, 60)} | {
    0: prose(_RNG, 3000)
}
JUNK = {n: junk(_RNG, 150) for n in range(100, 160)}
BEFORE, AFTER = prose(_RNG, 100), prose(_RNG, 100)
INJECTED_DOCUMENTS = {
    200: CLEAN[1].replace(" ", "  ", 3),
    201: f"{CLEAN[0]} ka",
    202: f"{BEFORE} {QUESTION} {AFTER}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | JUNK | INJECTED_DOCUMENTS
    tables = {
        "documents": pd.DataFrame(
            {"doc_id": list(texts), "text": list(texts.values())}
        ).assign(lang="xx", source="web", n_chars=list(map(len, texts.values()))),
        "labels": pd.DataFrame(
            {"doc_id": [*CLEAN, *JUNK], "quality": [1] * 60 + [0] * 60}
        ),
        "benchmark": pd.DataFrame({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        table.to_parquet(corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_packs_only_clean_text(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    decoded_texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(doc_pieces.ids), "<u4")[:-1].tolist()
        )
        for doc_id, doc_pieces in pieces.groupby("doc_id")
    }
    assert decoded_texts == CLEAN | {202: f"{BEFORE}  {AFTER}"}


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (1, CLEAN[1])]], ids=["empty", "odd"]
)
def test_every_stage_handles_empty_and_edge_case_input(spark, folder, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert stage is corpus_pipeline.pack_windows or result.dtypes == docs.dtypes
        doc_ids = {row.doc_id for row in result.collect()}
        assert doc_ids <= {row[0] for row in rows} and (1 in doc_ids) == bool(rows)
