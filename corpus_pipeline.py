"""From raw documents to packed training windows: filter, deduplicate, decontaminate and pack.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null text is treated as empty, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stallbook.llm import decontamination, exact_dedup, packing, quality, simhash
from stallbook.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    tokenizer_file,
)
from stallbook.session import start_session, stored


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `data_dir`."""
    return quality.filter_by_quality(
        docs, quality_model(spark, data_dir), QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages matching the benchmark table and drop mostly contaminated documents."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.decontaminate(docs, benchmark, length_column="n_chars")


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into windows that each preserve the source mix."""
    chunks = packing.pack_documents(docs, tokenizer_file(), window=1024)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality classifier", keep_prose),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", cut_benchmark),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing intermediate results to Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stored(stage(spark, docs, data_dir), stage.__name__)
    return final_stage(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the windows, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(start_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
