import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from stallbook.operators.graph import connected_components, build_cooccurrence_edges
from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.operators.keys import (
    ascending,
    first_per_key,
    flag_existing_keys,
    reject_duplicate_keys,
)
from stallbook.operators.rules import (
    filter_valid_rows,
    conform_to_schema,
    validate_rows,
)
from stallbook.operators.running import with_preceding_aggregates
from stallbook.schema import DIM_GEO, DIM_PRODUCT, DIM_SELLER, Field, Table
from stallbook.session import settings
from tests.markets import make_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    final_plan,
    reference_components,
    sorted_rows,
    rows_of,
)


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield spark


def collect_components(components):
    members = defaultdict(set)
    for node, component in components.collect():
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_validation_reports_first_failed_rule(spark):
    zips = [
        (0, ""),
        (99999, "AA", 90, -180),
        (-1, None),
        (100000, "AA"),
        (None,),
        (5, "AAA"),
    ]
    assert rows_of(
        validate_rows(make_df(spark, DIM_GEO, zips), DIM_GEO),
        "zip_code_prefix",
        "reason",
    ) == [
        (-1, "range:zip_code_prefix"),
        (0, None),
        (5, "length:state"),
        (99999, None),
        (100000, "range:zip_code_prefix"),
        (None, "null_key"),
    ]


def test_validation_rejects_orphaned_foreign_keys(spark):
    sellers = make_df(spark, DIM_SELLER, [("a", 1), ("b", 2)])
    validated = validate_rows(
        sellers, DIM_SELLER, {DIM_GEO: make_df(spark, DIM_GEO, [(1, "AA")])}
    )
    expected = [("a", None), ("b", "foreign_key:seller_zip_code_prefix")]
    assert rows_of(validated, "seller_id", "reason") == expected


def test_defaults_apply_only_to_missing_columns(spark):
    explicit_null = make_df(spark, DIM_PRODUCT, [("p", None, 5)])
    assert rows_of(conform_to_schema(explicit_null, DIM_PRODUCT)) == [("p", None, 5)]
    key_only = explicit_null.select("product_id")
    assert rows_of(conform_to_schema(key_only, DIM_PRODUCT)) == [("p", "General", None)]


@pytest.mark.parametrize(("partitions", "is_hot"), [(1, False), (7, False), (7, True)])
def test_deduplication_is_independent_of_partitioning(large, partitions, is_hot):
    # The fullwidth tilde sorts before the emoji in byte order, but after it by UTF-16 code unit.
    rows = [("k", value, None) for value in (None, "📦", "～") * 20]
    rows += [("k", "a", "invalid"), ("other", None, None)]
    df = large.createDataFrame(rows, "k string, v string, reason string").repartition(
        partitions
    )
    expected = [("k", "～"), ("other", None)]
    assert (
        rows_of(first_per_key(filter_valid_rows(df), ["k"], ascending(["v"])))
        == expected
    )
    hot_keys = list(large.sql("SELECT xxhash64('k')").first()) if is_hot else []
    flagged = reject_duplicate_keys(df, ["k"], ascending(["v"]), hot_keys)
    num_shuffles = final_plan(flagged).count("Exchange hashpartitioning")
    assert num_shuffles == (0 if partitions == 1 else 1 + is_hot)
    assert rows_of(filter_valid_rows(flagged)) == expected
    reasons = Counter(row.reason for row in flagged.collect())
    assert reasons == {None: 2, "invalid": 1, "repeated_key": 59}


def test_duplicate_keys_are_dropped_before_shuffle(large):
    df = large.range(100, numPartitions=4).selectExpr("id % 2 AS k", "id AS v")
    plan = final_plan(first_per_key(df, ["k"], ascending(["v"])))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_small_batch_lookup_does_not_shuffle_existing_keys(spark, store):
    existing = spark.range(5_000_000).toDF("k")
    with store.scratch(
        existing.join(spark.range(3).toDF("k"), "k").selectExpr("k - 1 k")
    ) as batch:
        flagged = flag_existing_keys(batch, existing, ["k"])
        assert rows_of(flagged) == [(-1, False), (0, True), (1, True)]
        join_subplan = final_plan(flagged).partition("LeftSemi")[2]
    assert "Exchange" not in join_subplan[: join_subplan.index("Range")]


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_salted_join_balances_skewed_key(large, hot_value):
    left = large.range(300_000).selectExpr(
        f"if(id % 3 = 0, {hot_value}, id % 5000) AS k", "id"
    )
    right = large.range(4000).selectExpr("id AS k", "-id AS v")
    hot_keys = find_hot_keys(left, "k")
    assert len(hot_keys) == 1

    def get_checksum_and_max_partition_share(joined):
        partition_stats = joined.groupBy(spark_partition_id().alias("task")).agg(
            expr("sum(hash(k, id, v)) AS checksum"), expr("count(*) AS n")
        )
        return partition_stats.selectExpr("sum(checksum)", "max(n) / sum(n)").first()

    unsalted = get_checksum_and_max_partition_share(left.join(right, "k", "left"))
    salted = get_checksum_and_max_partition_share(
        salted_join(left, right, "k", hot_keys, "left")
    )
    assert salted[0] == unsalted[0]
    assert salted[1] < 0.2 < 1 / 3 < unsalted[1]


def test_hot_key_threshold_scales_with_partition_count(spark):
    df = spark.range(3_000_000).selectExpr("id % 300 AS k")
    assert find_hot_keys(df, "k") == []
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert len(find_hot_keys(df, "k")) == 300


def test_foreign_key_check_balances_skewed_key(large):
    table = Table("lines", (Field("seller_id", parent=DIM_SELLER),))
    lines = large.range(300_000).selectExpr(
        "string(if(id % 3 = 0, 7, id % 5000)) AS seller_id"
    )
    sellers = large.range(4000).selectExpr("string(id) AS seller_id")
    validated = validate_rows(lines, table, {DIM_SELLER: sellers})
    stats = (
        validated.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("reason"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in stats) < 60_000
    assert sum(rejected_count for *_, rejected_count in stats) == 40_000


@pytest.mark.parametrize("group", [["g"], []])
def test_running_aggregates_carry_across_partitions(large, group):
    rng = random.Random(0)
    keys = [
        rng.choice(["hot", "hot", f"g{rng.randrange(40)}", "z"]) for _ in range(2000)
    ]
    rows = [(key, n, rng.choice([None, -5, n % 97])) for n, key in enumerate(keys)]
    preceding, expected = defaultdict(list), []
    for g, n, value in rows:
        values = preceding[g if group else None]
        expected.append((g, n, value, sum(values), max(values, default=None)))
        values += [] if value is None else [value]
    df = large.createDataFrame(
        rng.sample(rows, len(rows)), "g string, n int, value int"
    )
    result = with_preceding_aggregates(
        df, group, ["n"], sums={"sum": "value"}, maxima={"max": "value"}
    )
    assert rows_of(result) == sorted_rows(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain{n:05}", f"chain{n + 1:05}") for n in range(50_000)]
    edges += [("star", f"ray{n}") for n in range(300)]
    edges += [tuple(f"n{n}" for n in rng.sample(range(500), 2)) for _ in range(300)]
    components = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert collect_components(components) == reference_components(edges)


@pytest.mark.parametrize("seed", range(3))
def test_cooccurrence_components_match_brute_force_pair_counting(spark, seed):
    rng = random.Random(seed)
    baskets = [
        [
            int(400 * rng.random() ** 2)
            for _ in range(rng.choice([1, 2, 2, 3, 4] * 8 + [40]))
        ]
        for _ in range(300)
    ]
    pairs = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    edges = build_cooccurrence_edges(
        spark.createDataFrame(rows, "basket int, item int")
    )
    expected = reference_components(pair for pair, count in pairs.items() if count > 1)
    assert reference_components(edges.collect()) == expected


def test_edge_count_stays_linear_with_huge_baskets_and_hot_item(spark):
    """Generating all item pairs for these baskets would produce billions of rows."""
    huge_baskets = spark.range(100_000).selectExpr(
        "-1 - id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets = spark.range(100_000).selectExpr(
        "id div 2", "if(id % 2 = 0, -1, 100000 + id)"
    )
    edges = build_cooccurrence_edges(huge_baskets.union(small_baskets))
    assert tuple(edges.selectExpr("count(*)", "count(DISTINCT b)").first()) == (
        49_999,
        49_999,
    )


def test_duplicate_baskets_add_no_redundant_edges(spark):
    baskets = spark.range(500_000).selectExpr(
        "id div 1000 AS basket", "id % 1000 AS item"
    )
    assert rows_of(build_cooccurrence_edges(baskets)) == [
        (0, item) for item in range(1, 1000)
    ]
