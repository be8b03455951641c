"""Queries that run the corpus operators with production settings on full tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from stallbook.llm import (
    decontamination,
    exact_dedup,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    urls,
    warc,
)
from stallbook.llm.additive import AdditiveModel
from stallbook.llm.urls import Rule
from stallbook.session import scratch_folder

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
SHARDS = tuple(f"shard-{index:03d}" for index in range(256))
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}"
        )
    return os.path.join(folder, TOKENIZER)


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Fit the quality model on the data in `data_dir`, excluding the held-out labels."""
    labels = _training_labels(spark, data_dir, "quality")
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, else by trees trained on the rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages, URL_RULES).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    folder = scratch_folder(spark, "archive")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(documents, quality_model(spark, data_dir))
    return _predictions(scored, QUALITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings repeated in the corpus and return per-document statistics."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents using the corpus's source distribution and return each piece's placement."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file()
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    assigned = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return assigned.select("doc_id", "slot", "shard")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contaminated words and matching benchmark items for each document."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(documents, benchmark).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.items)) AS n_items",
        "sha2(array_join(overlap.items, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, _training_labels(spark, data_dir, "toxic")
    )
    return _predictions(toxicity.score_toxicity(documents, model), TOXICITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = exact_dedup.find_duplicates(spark, f"{data_dir}/documents.parquet")
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of four.
    """
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def _is_held_out() -> Column:
    """Return a predicate selecting the third of ids that are held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
