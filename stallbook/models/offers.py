"""Recommend products to each customer using association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
)

from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.operators.running import with_preceding_aggregates
from stallbook.session import checkpoint, stored, run_concurrently

PERSON_KEY = "customer_unique_id"

# Added to a product's buyer count so that rules with low support get low confidence.
_CONFIDENCE_SMOOTHING = 10


def next_purchase_offers(
    history: DataFrame, k: int = 5, max_candidates: int = 20
) -> DataFrame:
    """Return, for each customer in `history`, the top `k` products in it they have not bought.

    The confidence of a rule a -> b is based on all customers who bought both products, at any time.
    A product's score is the summed confidence of the rules leading to it from the customer's
    purchases. Ties, including unscored products, are broken by buyer count.

    Each purchase generates a few candidates from the same customer's other purchases, and each
    product keeps rules for its `max_candidates` most frequent ones. This avoids an all-pairs join
    and keeps the work linear in the size of the history. Since each purchase joins to that many
    rules, customer and product ids are encoded as integers for the intermediate steps.
    """
    hot_keys = find_hot_keys(history, "product_id", PERSON_KEY)
    product_index = _build_id_index(history, "product_id")
    customer_index = _build_id_index(history, PERSON_KEY)
    purchases = history.select(
        PERSON_KEY, "product_id", "purchase_date", "order_id", "order_item_id"
    )
    purchases = _recode_column(
        _recode_column(purchases, customer_index, PERSON_KEY, hot_keys),
        product_index,
        "product_id",
        hot_keys,
    )
    offers = stored(
        _rank_offers(stored(purchases, "purchases"), k, max_candidates), "offers"
    )
    hot_keys = find_hot_keys(offers, "product_id")
    for column, id_index in (
        ("product_id", product_index),
        (PERSON_KEY, customer_index),
    ):
        offers = _recode_column(
            offers, id_index.select("number", column), column, hot_keys
        )
    return offers


def _build_id_index(history: DataFrame, column: str) -> DataFrame:
    """Map each distinct id in `column` to an order-preserving surrogate key, `number`."""
    ids = history.select(column).dropna().distinct().orderBy(column)
    return stored(ids.withColumn("number", monotonically_increasing_id()), "numbers")


def _recode_column(
    df: DataFrame, mapping: DataFrame, column: str, hot_keys: list[int]
) -> DataFrame:
    """Replace a column's values using the (old, new) pairs in `mapping`, preserving nulls."""
    joined = salted_join(df, mapping.toDF(column, "_new"), column, hot_keys, "left")
    return joined.withColumn(column, col("_new")).select(*df.columns)


def _rank_offers(history: DataFrame, k: int, max_candidates: int) -> DataFrame:
    first_purchases = history.groupBy(PERSON_KEY, "product_id").agg(
        expr("min(struct(purchase_date, order_id, order_item_id)) AS moment"),
        expr("1 AS one"),
    )
    purchases = checkpoint(
        with_preceding_aggregates(
            first_purchases.selectExpr("*", "struct(moment, product_id) AS step"),
            group=[PERSON_KEY],
            order=["moment"],
            sums={"had_before": "one"},
            maxima={"last_step": "step"},
        ).selectExpr(
            PERSON_KEY, "product_id", "had_before", "last_step.product_id AS previous"
        )
    )
    # For a customer with n products, the n + k most popular include at least k they have not bought.
    next_rank = f"had_before + {k}"
    fallback_ranks = purchases.selectExpr(
        PERSON_KEY,
        f"explode(sequence(if(had_before = 0, 0, {next_rank}), {next_rank})) AS place",
    )
    popularity, hot_keys, hot_rank_keys = run_concurrently(
        history.sparkSession,
        [
            lambda: _rank_by_popularity(purchases),
            lambda: find_hot_keys(purchases, "product_id", PERSON_KEY),
            lambda: find_hot_keys(fallback_ranks, "place"),
        ],
    )
    rules = _build_association_rules(
        purchases,
        _generate_candidates(purchases, popularity, hot_keys, max_candidates),
        popularity,
        hot_keys,
    )

    rule_offers = salted_join(purchases, rules, "product_id", hot_keys).selectExpr(
        PERSON_KEY, "offer AS product_id", "confidence", "place", "false AS has_it"
    )
    fallback_offers = salted_join(fallback_ranks, popularity, "place", hot_rank_keys)
    scored = (
        rule_offers.union(
            fallback_offers.selectExpr(PERSON_KEY, "product_id", "0", "place", "false")
        )
        .union(purchases.selectExpr(PERSON_KEY, "product_id", "0", "NULL", "true"))
        .groupBy(PERSON_KEY, "product_id")
        .agg(
            *map(
                expr,
                ["sum(confidence) score", "min(place) place", "bool_or(has_it) has_it"],
            )
        )
    )
    rank_window = Window.partitionBy(PERSON_KEY).orderBy(desc("score"), "place")
    return (
        scored.filter("NOT has_it")
        .select(PERSON_KEY, row_number().over(rank_window).alias("rank"), "product_id")
        .filter(col("rank") <= k)
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count (`buyers`) and zero-based popularity rank (`place`)."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    with_sort_key = buyer_counts.selectExpr("*", "-buyers AS descending", "1 AS one")
    ranked = with_preceding_aggregates(
        with_sort_key, [], ["descending", "product_id"], sums={"place": "one"}
    )
    return checkpoint(ranked.select("product_id", "buyers", "place"))


def _generate_candidates(
    purchases: DataFrame,
    popularity: DataFrame,
    hot_keys: list[int],
    max_candidates: int,
) -> DataFrame:
    """Return each product's most frequent (product_id, offer) candidate pairs.

    Each purchase is paired, in both directions, with the customer's previous purchase and with the
    most popular product they bought.
    """
    ranked = salted_join(purchases, popularity, "product_id", hot_keys)
    best_sellers = ranked.groupBy(PERSON_KEY).agg(
        min_by("product_id", "place").alias("best_seller")
    )
    pair_counts = (
        salted_join(purchases, best_sellers, PERSON_KEY, hot_keys)
        .selectExpr("product_id AS a", "explode(array(previous, best_seller)) AS b")
        .filter("a <> b")
        .selectExpr("stack(2, a, b, b, a) AS (product_id, offer)")
        .groupBy("product_id", "offer")
        .count()
    )
    pair_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("count"), "offer")
    )
    top_pairs = pair_counts.withColumn("standing", pair_rank).filter(
        col("standing") <= max_candidates
    )
    return top_pairs.select("product_id", "offer")


def _build_association_rules(
    purchases: DataFrame,
    candidates: DataFrame,
    popularity: DataFrame,
    hot_keys: list[int],
) -> DataFrame:
    """Build `product_id` -> `offer` rules. Confidences are decimals so that their sums are exact."""
    co_purchase_counts = (
        salted_join(purchases, candidates, "product_id", hot_keys)
        .join(
            purchases.selectExpr(PERSON_KEY, "product_id AS offer"),
            [PERSON_KEY, "offer"],
            "left_semi",
        )
        .groupBy("product_id", "offer")
        .count()
    )
    rules = salted_join(
        co_purchase_counts, popularity, "product_id", hot_keys
    ).selectExpr(
        "product_id",
        "offer",
        f"CAST(count / (buyers + {_CONFIDENCE_SMOOTHING}) AS decimal(13,12)) AS confidence",
    )
    return salted_join(
        rules, popularity.selectExpr("product_id AS offer", "place"), "offer", hot_keys
    )
