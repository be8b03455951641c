"""URL filtering with allow/block rules, falling back to gradient-boosted trees.

The model uses only lexical URL features, so a page can be classified before it is fetched. Feature
extraction, training and scoring all run in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.texts import deterministic_sample
from stallbook.session import stored

# Prefixes and suffixes to target-encode by block rate, as (URL component, regex).
_AFFIXES = {
    "top_domain": ("host", r"(?:^|\.)([^.]*+)\z"),
    "site": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
    "first_folder": ("path", r"^/([^/]*+)/"),
}
# Pseudo-count that smooths each affix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 10
_EXAMPLES_PER_TASK = 25_000
# Block rates for training examples are computed out-of-fold to avoid target leakage. URLs being
# scored belong to no training fold, so they use the counts from all folds.
_FOLDS = 5


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier. Without both classes, `trees` is None and scores are `block_rate`.

    `affixes` holds (kind, affix, fold, seen, blocked), at most a few rows per training example.
    """

    trees: GBTClassificationModel | None
    affixes: DataFrame
    block_rate: float

    def score(self, pages: DataFrame) -> DataFrame:
        """Add `block_score`, from 0 to 1. A null `url` is scored as an empty string."""
        if self.trees is None:
            return pages.withColumn("block_score", lit(self.block_rate))
        packed = pages.drop("block_score").select(struct("*").alias("page"), "url")
        packed = packed.withColumn("fold", lit(_FOLDS))
        scored = self.trees.transform(
            _with_features(packed, self.affixes, self.block_rate)
        )
        return scored.select(
            "page.*", vector_to_array("probability")[1].alias("block_score")
        )


def split_url(url: Column) -> dict[str, Column]:
    """Extract `host` (A-Z lowercased) and `path`; both are empty if `url` is null or lacks '://'."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (null if no match).

    Ties go to the rule listed first. Existing columns with those four names are replaced.
    """
    host, path = col("host"), col("path")
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([str(rule), rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns(split_url(col("url")))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 200_000,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train on up to `max_examples` distinct rows of (`url`, boolean `blocked`), sampled by hash.

    Rows with a null in either column are ignored. With no examples, the model blocks nothing.
    """
    valid_examples = labelled.select(
        "url", col("blocked").cast("int").alias("label")
    ).dropna()
    fold = pmod(F.hash("url"), lit(_FOLDS))
    examples = stored(
        deterministic_sample(valid_examples, max_examples).withColumn("fold", fold),
        "url-examples",
    )
    count, block_rate = examples.agg(
        F.count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    other_folds = expr(f"explode(array_remove(sequence(0, {_FOLDS}), fold)) AS fold")
    counts = (
        examples.select("label", other_folds, *_hash_affixes())
        .unpivot(["label", "fold"], list(_AFFIXES), "kind", "affix")
        .groupBy("kind", "affix", "fold")
        .agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))
    )
    affixes = stored(counts, "url-affixes")
    if block_rate in (0, 1):
        return UrlModel(None, affixes, block_rate)
    repartitioned = examples.repartition(count // _EXAMPLES_PER_TASK + 1)
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.2, seed=0)
    return UrlModel(
        classifier.fit(_with_features(repartitioned, affixes, block_rate)),
        affixes,
        block_rate,
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` ('allow' or 'block') and `block_score` to every row.

    If no `model` is given, one is trained on the URLs that match a rule, generalizing the rules to
    similar URLs. A null or malformed URL has an empty host and path and is classified by the model.
    Duplicate rows get the same result, and empty input returns no rows. Existing columns with the
    names above are replaced; all others pass through.
    """
    with_rules = apply_rules(pages, rules)
    model = model or fit_url_model(
        with_rules.selectExpr("url", "verdict = 'block' AS blocked")
    )
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    return model.score(with_rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL, keyed by name."""
    url = coalesce(url, lit(""))
    host, path = split_url(url).values()
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    length = greatest(F.length(url), lit(1))
    char_frequencies = transform(
        array_remove(array_distinct(split(url, "")), ""),
        lambda character: 1 - F.length(replace(url, character)) / length,
    )
    first_digit = regexp_extract(path, "[0-9]", 0).try_cast("int")
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": regexp_count(host, lit(r"\.")),
        "path_depth": regexp_count(path, lit("/[^/]")),
        "hyphens": regexp_count(host, lit("-")),
        "digit_ratio": regexp_count(url, lit("[0-9]")) / length,
        "first_digit": coalesce(first_digit, lit(-1)),
        "entropy": aggregate(
            char_frequencies, lit(0.0), lambda acc, p: acc - p * log2(p)
        ),
        "parameters": regexp_count(query, lit("[^&]+")),
    }


def _hash_affixes() -> list[Column]:
    """Hash each URL affix so that broadcast count rows stay small regardless of URL length."""
    parts = split_url(col("url"))
    return [
        xxhash64(regexp_extract(parts[part], pattern, 1)).alias(kind)
        for kind, (part, pattern) in _AFFIXES.items()
    ]


def _with_features(df: DataFrame, affixes: DataFrame, block_rate: float) -> DataFrame:
    features = list(lexical_features(col("url")).values())
    joined = df.select("*", *_hash_affixes())
    for kind in _AFFIXES:
        counts = affixes.filter(col("kind") == kind).select(
            col("affix").alias(kind),
            "fold",
            struct("seen", "blocked").alias(f"{kind}_counts"),
        )
        joined = joined.join(broadcast(counts), [kind, "fold"], "left")
        num_seen, num_blocked = (
            zeroifnull(f"{kind}_counts.{name}") for name in ("seen", "blocked")
        )
        features += [
            num_seen,
            (num_blocked + _PRIOR_EXAMPLES * block_rate) / (num_seen + _PRIOR_EXAMPLES),
        ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return joined.select(*df.columns, vector.alias("features"))
