"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Nulls in every column, blank texts, a duplicate row, and one ID shared by two different texts.
EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n", "web"),
    (9004, "the same row twice", "books"),
    (9004, "the same row twice", "books"),
    (9005, "one id", "web"),
    (9005, "Öne îd, two texts \U0001f600 \x00", "web"),
    (None, "a text without an id", "web"),
    (None, None, None),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key data digest file first salt _salt document fingerprint component leader queue ids label
    features probability page found _metadata a.b
""".split()

_SYLLABLES = "ka lo mi ren tu sha vel or in é ba dor".split()


def words(draw: random.Random, count: int) -> list[str]:
    return [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)
    ]


def prose(draw: random.Random, count: int) -> str:
    separators = draw.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
    return "".join(
        word + separator for word, separator in zip(words(draw, count), separators)
    ).strip()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, source]) rows and add the `CONFLICTING_COLUMNS`."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(rows_with_source, DOCUMENT_SCHEMA).coalesce(3)
    )
