"""Item co-occurrence graphs and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    row_number,
)

from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.session import checkpoint, stored

_ITEMS_PER_CHUNK = 1000


def build_cooccurrence_edges(basket_items: DataFrame) -> DataFrame:
    """Return edges (a, b) connecting exactly the items that share two baskets, or a chain of them.

    `basket_items` has the columns `basket` and `item`.

    Enumerating item pairs would be quadratic in basket size. However, two items in two baskets form
    a 4-cycle in the bipartite basket-item graph, and each 4-cycle can be found from its highest-
    degree node by visiting only lower-ranked nodes (Chiba and Nishizeki, 1985). Each edge then
    costs the smaller degree of its endpoints, so large baskets and popular items stay cheap.
    """
    basket_items = checkpoint(basket_items.select("basket", "item").distinct())
    hot = find_hot_keys(basket_items, "basket", "item")
    basket_items = salted_join(
        basket_items, _prune_baskets(basket_items), "basket", hot
    )
    items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("item_degree"))
        .filter("item_degree > 1")
    )
    edges = checkpoint(salted_join(basket_items, items, "item", hot))

    item_wedges = _find_wedges(
        edges, "item", "basket", "item_degree >= basket_degree", hot
    )
    item_pairs = item_wedges.groupBy("top", "item").count().filter("count > 1")

    # All items shared by two baskets are connected, so a star centred on the smallest id suffices.
    basket_wedges = _find_wedges(
        edges, "basket", "item", "basket_degree > item_degree", hot
    )
    chunk_id = expr(f"pmod(xxhash64(item), basket_degree div {_ITEMS_PER_CHUNK} + 1)")
    star_edges = (
        basket_wedges.groupBy("top", "basket", chunk_id)
        .agg(collect_list("item").alias("items"))
        .withColumn(
            "hub", F.min(array_min("items")).over(Window.partitionBy("top", "basket"))
        )
        .select("hub", explode("items"))
    )
    return (
        item_pairs.select("top", "item")
        .union(star_edges)
        .toDF("a", "b")
        .filter("a <> b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (a, b) with a member of its `component`, ignoring self-loops.

    Each iteration contracts every node into the minimum of itself and its neighbours, ordered by a
    reseeded hash. This shrinks any graph by a constant factor on average, so even a long chain
    takes a logarithmic number of ever cheaper iterations (Boegeholz, Brand and Todor, 2020).
    """
    pairs = _materialise_distinct_edges(edges)
    contractions: list[tuple[DataFrame, Sequence[int]]] = []
    while not pairs.isEmpty():
        adjacency = pairs.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        hot = find_hot_keys(pairs, "a", "b")
        node_rank, neighbour_rank = (
            f"struct(xxhash64({name}, {len(contractions)}) AS draw, {name} AS id)"
            for name in adjacency.columns
        )
        representative = expr(
            f"min(least({node_rank}, {neighbour_rank})).id AS component"
        )
        labels = stored(adjacency.groupBy("node").agg(representative), "merges")
        contractions.append((labels, hot))
        pairs = _materialise_distinct_edges(
            _relabel(_relabel(pairs, "a", labels, hot), "b", labels, hot)
        )

    components = pairs.toDF("node", "component").filter("false")
    for labels, hot in reversed(contractions):
        components = _relabel(labels, "component", components, hot)
    return components


def _prune_baskets(basket_items: DataFrame) -> DataFrame:
    """Return the baskets that can contribute an edge, with their `basket_degree`.

    Only multi-item baskets qualify. Two identical baskets already connect all their items, so
    further duplicates are dropped, identified by a 128-bit digest of their items.
    """
    digest = [
        expr(f"bit_xor(xxhash64({seed}, item)) AS digest_{seed}") for seed in (0, 1)
    ]
    baskets = basket_items.groupBy("basket").agg(
        count("*").alias("basket_degree"), *digest
    )
    window = Window.partitionBy("basket_degree", "digest_0", "digest_1").orderBy(
        "basket"
    )
    ranked = baskets.filter("basket_degree > 1").withColumn(
        "copy", row_number().over(window)
    )
    return ranked.filter("copy <= 2").select("basket", "basket_degree")


def _find_wedges(
    edges: DataFrame, end: str, middle: str, end_is_higher: str, hot: Sequence[int]
) -> DataFrame:
    """Return paths `top` - `middle` - `end` where `top` ranks highest by degree and id."""
    top_edges = edges.filter(end_is_higher).selectExpr(
        middle, f"{end} AS top", f"{end}_degree AS top_degree"
    )
    paths = salted_join(edges, top_edges, middle, hot)
    return paths.filter(
        f"top_degree > {end}_degree OR (top_degree = {end}_degree AND top > {end})"
    )


def _materialise_distinct_edges(edges: DataFrame) -> DataFrame:
    """Materialise distinct edges as a table, as a checkpoint would keep the plan's size estimate.

    Every join multiplies that estimate, and after a dozen iterations just computing it takes hours.
    """
    pairs = (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return stored(pairs, "edges")


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot: Sequence[int]
) -> DataFrame:
    joined = salted_join(df, labels.toDF(column, "_label"), column, hot, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
