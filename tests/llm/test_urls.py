"""Tests for URL classification. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from stallbook.llm.queries import URL_RULES
from stallbook.llm.urls import (
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns, words
from tests.support import sorted_rows, rows_of

URL_RULE_CASES = [
    (
        "https://M.Example.ORG/es/7?a=/en/1",
        "m.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/19#top",
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, None),
    ("x://com/de/http://a.org/\n", "com", "/de/http://a.org/\n", "com/de/", "block"),
    ("http://É.com:80/fr/", "É.com:80", "/fr/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    df = spark.createDataFrame(
        [(url, "old", 1) for url in urls], "url string, rule string, site int"
    )
    return with_conflicting_columns(df.coalesce(2))


def make_labelled_urls(spark, seed, count):
    """Generate labelled URLs. Only blocked ones have many digits, many parameters or an unusual TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, folder, page = words(rng, 3)
        base_url = f"https://{site}.{rng.choice(['com', 'org'])}/{folder}/{page}"
        blocked_urls = [
            f"{base_url}/{rng.getrandbits(60)}",
            f"{base_url}?a=b&c=d&e=f",
            f"http://{site}.zip/{page}",
        ]
        rows.append(
            rng.choice(
                [
                    (base_url, False),
                    (f"{base_url}?p=2", False),
                    (rng.choice(blocked_urls), True),
                ]
            )
        )
    return spark.createDataFrame(rows, "url string, blocked boolean").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(make_labelled_urls(spark, 1, 5000), max_examples=4000, trees=8)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(pages(spark, [row[0] for row in URL_RULE_CASES]), URL_RULES)
    assert rows_of(result_df, "url", "host", "path", "rule", "verdict") == sorted_rows(
        URL_RULE_CASES
    )


def test_lexical_features(spark):
    features = lexical_features(col("url"))
    df = pages(spark, ["ab://c-d.e/f/42?g=1&h#i&j", "aabc", None]).select("url")
    full_row, short_row, null_row = (
        row.asDict() for row in df.withColumns(features).collect()
    )
    assert {name: full_row[name] for name in features if name != "entropy"} == {
        "length": 25,
        "host_length": 5,
        "path_length": 5,
        "host_depth": 1,
        "path_depth": 2,
        "hyphens": 1,
        "digit_ratio": 3 / 25,
        "first_digit": 4,
        "parameters": 2,
    }
    assert (short_row["entropy"], null_row["entropy"]) == (pytest.approx(1.5), 0)


def test_model_generalizes_to_unseen_urls(spark, model):
    scored = model.score(make_labelled_urls(spark, 2, 300)).toPandas()
    assert ((scored.block_score >= 0.5) == scored.blocked).mean() >= 0.97


def test_rules_override_model_and_every_row_is_classified(spark, model):
    long_url = "http://a.net/" + "7a." * 30_000
    urls = [
        "http://a.org/b?a=b&c=d&e=f",
        *["http://a.com/b?a=b&c=d&e=f"] * 2,
        None,
        "",
        long_url,
    ]
    classified = classify_urls(pages(spark, urls), URL_RULES, model).collect()
    assert [row.url for row in classified] == urls
    assert [row.verdict for row in classified[:3]] == ["allow", "block", "block"]
    assert all(row.verdict in ("allow", "block") for row in classified)
    assert all(
        row[name] == name and row.site == 1
        for row in classified
        for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [
        ([], []),
        ([None], ["allow"]),
        (["http://a.com/de/", "http://a.net/"], ["block", "block"]),
    ],
)
def test_classifies_with_too_few_labels_to_train(spark, urls, verdicts):
    assert [
        row.verdict for row in classify_urls(pages(spark, urls), URL_RULES).collect()
    ] == verdicts
