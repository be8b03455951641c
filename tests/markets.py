"""Small marketplace datasets for tests. All IDs, locations and text values are synthetic."""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.schema import (
    CSV_FOLLOWUP,
    CSV_RECORDS,
    CUSTOMER_CORRECTIONS,
    CUSTOMERS,
    DIM_GEO,
    FACT_SALES,
    FEEDS,
    GEOLOCATION,
    INPUT_TABLES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_CORRECTIONS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TIME,
    TRANSLATION,
    WAREHOUSE_TABLES,
)
from stallbook.sources.export import export_path
from stallbook.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    TIME: pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}


def arrow(table, rows):
    """Build an Arrow table from tuples in column order.

    Decimals and timestamps are parsed from strings. Short tuples are padded with nulls.
    """

    def parse_value(field, row, index):
        raw = row[index] if index < len(row) else None
        if raw is None or field.type in ("string", "int", "bigint"):
            return raw
        return (
            datetime.fromisoformat(str(raw))
            if field.type == TIME
            else Decimal(str(raw))
        )

    return pa.table(
        {
            field.name: pa.array(
                [parse_value(field, row, i) for row in rows], _ARROW_TYPES[field.type]
            )
            for i, field in enumerate(table.fields)
        }
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(arrow(table, rows), table.ddl)


def write_market(folder, tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow(table, tables.get(table, [])), export_path(str(folder), table)
        )
    return str(folder)


def make_warehouse(spark, sales, zips=()):
    """Build a warehouse from `sales`, each a dict of only the columns relevant to the test."""
    defaults = {
        "order_item_id": 1,
        "price": 1,
        "state": "AA",
        "purchase_date": "2023-01-01",
    }
    filled_sales = [
        defaults | {"order_id": f"o{n}"} | sale for n, sale in enumerate(sales)
    ]
    rows_by_table = {
        FACT_SALES: [tuple(map(sale.get, FACT_SALES.columns)) for sale in filled_sales],
        DIM_GEO: zips,
    }
    return Warehouse(
        *(
            make_df(spark, table, rows_by_table.get(table, []))
            for table in WAREHOUSE_TABLES
        )
    )


def records(texts_by_feed, received="2024-01-08", first_id=1):
    """Build landing-table rows for one file per feed, with a header followed by the given records."""
    rows = []
    for feed, texts in texts_by_feed.items():
        for record_number, text in enumerate(["\ufeffheader", *texts], start=1):
            file_name = f"{feed}_{received}.csv"
            rows.append(
                (first_id + len(rows), feed, file_name, record_number, received, text)
            )
    return rows


def product(product_id, category, weight_g):
    return (product_id, category, None, None, None, weight_g)


def line(order_id, order_item_id, product_id, seller_id, price, freight=None, due=None):
    return (order_id, order_item_id, product_id, seller_id, due, price, freight)


# Thirteen order lines, of which nine become sales. Small enough to verify every report by hand.
TINY = {
    GEOLOCATION: [
        (1001, "-23.50", "-46.60", None, "SP"),
        (1001, "-23.60", "-46.70", None, "SP"),
        (1002, "-22.00", "-47.00", None, "SP"),
        (2002, "-21.00", "-44.00", None, "SP"),
        (2002, "-22.90", "-43.20", None, "RJ"),
        (3003, "-19.90", "-43.90", None, "MG"),
        (4004, "95.00", "-40.00", None, "BA"),
    ],
    CUSTOMERS: [
        ("c1", "u1", 1001, None, "SP"),
        ("c2", "u1", 2002, None, "RJ"),
        ("c3", "u2", 1002, None, "MG"),
        ("c4", "u3", 3003, None, "MG"),
        ("c5", "u4", 4004, None, "BA"),
        ("c6", "u5", None, None, "SP"),
    ],
    SELLERS: [("s1", 1001), ("s2", 2002), ("s3", 3003), ("s4", 9999)],
    PRODUCTS: [
        product("p1", "beleza", 1999),
        product("p2", "beleza", 2000),
        product("p3", "moveis", 10000),
        product("p4", "moveis", 10001),
        product("p5", None, None),
        product("p6", "outros", 500),
        product("p7", "beleza", 0),
    ],
    TRANSLATION: [("beleza", "beauty"), ("moveis", "furniture")],
    ORDERS: [
        ("o1", "c1", "delivered", "2017-01-15 10:05:00"),
        ("o2", "c2", "canceled", "2017-01-31 23:59:59"),
        ("o3", "c3", "delivered", "2017-02-01 00:00:00"),
        ("o4", "c4", "delivered", "2018-02-10 10:30:00"),
        ("o5", "c5", "delivered", "2018-03-01 12:00:00"),
    ],
    ORDER_ITEMS: [
        line("o1", 1, "p1", "s1", "100.00", "10.00"),
        line("o1", 2, "p2", "s1", "50.00", "10.00"),
        line("o1", 3, "p2", "s1", "50.00", "10.00"),
        line("o1", 4, "p3", "s2", "200.00", "30.00"),
        line("o2", 1, "p6", "s1", "40.00", "10.00"),
        line("o3", 1, "p1", "s1", "100.00", "10.00"),
        line("o3", 2, "p4", "s2", "300.00", "35.00"),
        line("o3", 3, "p5", "s1", "20.00", None),
        line("o4", 1, "p6", "s1", "40.02", "7.00"),
        line("o4", 2, "p7", "s1", "10.00", "1.00"),
        line("o4", 3, "p1", "s4", "10.00", "1.00"),
        line("o5", 1, "p1", "s1", "10.00", "1.00"),
        line("o9", 1, "p1", "s1", "10.00", "1.00"),
    ],
}

# Nonexistent or ambiguous times at DST transitions, and reporting period boundaries.
_EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2022-12-31 23:59:59",
    "2023-10-15 00:00:00",
    "2023-12-14 23:59:59",
    "2023-12-15 00:00:00",
]
_EDGE_CASE_VALUES = {
    "string": [
        None,
        "",
        " ",
        "A",
        "é",
        "📦",
        "～",
        'say "a, b"',
        "x" * 50,
        "x" * 51,
        "y" * 101,
    ],
    "int": [None, 0, -1, 1, 1999, 2000, 10000, 10001, 99999, 100000, 2**31 - 1],
    TIME: [None, *_EDGE_CASE_TIMESTAMPS],
    "decimal(10,2)": [None, "0", "-0.01", "0.01", "99999999.99"],
    "decimal(10,8)": [None, "90", "-90.00000001", "0.00000001"],
    "decimal(11,8)": [None, "-180", "180.00000001", "-120.5"],
}
_EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    "NULL",
    " 1",
    "+1",
    "1e2",
    '"1,5"',
    "1.005",
    "007",
    "2023-02-29 00:00:00",
]


def make_dirty_market(seed):
    """Generate an export, CSV deliveries and corrections with data quality problems.

    The data includes nulls, duplicates, ties, extreme values and malformed records.
    """
    rng = random.Random(seed)
    market = _make_dirty_feeds(rng, range(700), spare=0)
    market[CSV_RECORDS] = []
    for received in ("2024-01-15", "2024-01-08"):
        feeds = _make_dirty_feeds(rng, range(600, 850), spare=6)
        texts = {
            feed.name: [_to_csv_record(rng, feed, row) for row in feeds[feed]]
            for feed in FEEDS
        }
        texts["coupons"] = ["a,b"]
        market[CSV_RECORDS] += records(texts, received, len(market[CSV_RECORDS]) + 5)
    feeds = _make_dirty_feeds(rng, range(560, 900, 2), spare=9)
    feeds[ORDERS] = feeds[ORDERS][::3]
    texts = {
        feed.name: [_to_csv_record(rng, feed, row) for row in feeds[feed]]
        for feed in FEEDS
    }
    market[CSV_FOLLOWUP] = records(texts, "2024-01-22")
    categories = ["uva", "figo", "fig", "novo", *_EDGE_CASE_VALUES["string"]]
    market[CUSTOMER_CORRECTIONS] = _make_corrections(
        rng, "c", [*range(45), *_EDGE_CASE_VALUES["int"]]
    )
    market[PRODUCT_CORRECTIONS] = _make_corrections(rng, "p", categories)
    return market


def _make_corrections(rng, prefix, values):
    ids = [None, "unknown", *(f"{prefix}{n}" for n in range(40))]
    return [
        (
            correction_id,
            f"2024-01-0{rng.randint(1, 3)}",
            rng.choice(ids),
            rng.choice(values),
        )
        for correction_id in rng.sample(range(1000), 120)
    ]


def _make_dirty_feeds(rng, order_numbers, spare):
    num_zips = 40 + spare
    num_products = 150 + spare
    num_sellers = 20 + spare
    categories = ["maçã", "pêra", "uva", "figo", "limão", "caju"]
    spellings = [
        *categories * 4,
        "MAÇÃ",
        "pera",
        unicodedata.normalize("NFD", "limão"),
        "fig",
        "uva ",
    ]

    def random_decimal(low, high):
        return Decimal(rng.randrange(low, high)).scaleb(-2)

    def skewed_key(count):
        return 0 if rng.random() < 1 / 3 else rng.randrange(count + 2)

    feeds = {feed: [] for feed in FEEDS}
    feeds[TRANSLATION] = list(
        zip([*categories[:5], "uva"], "apple pear grape fig lime berry".split())
    )
    for n in [*range(num_zips)] * 3:
        coordinates = (
            random_decimal(-2500, -2400) + n % 9,
            random_decimal(-4700, -4600) - n % 7,
        )
        feeds[GEOLOCATION].append(
            (n, *coordinates, "town", ["AA", "BB", "aa", "AA", ""][n % 5])
        )
    for n in range(num_sellers):
        feeds[SELLERS].append((f"s{n}", n, f"town {n % 3}", "AA"))
    for n in range(num_products):
        sizes = [rng.randrange(1, limit) for limit in (60, 900, 5, 13000, 50, 50, 50)]
        feeds[PRODUCTS].append((f"p{n}", rng.choice(spellings), *sizes))
    for n in order_numbers:
        order_id, purchased_at = f"o{n}", datetime(2022, 9, 1) + timedelta(
            hours=rng.randrange(480 * 24)
        )
        event_times = [
            purchased_at + timedelta(days=rng.randrange(-1, 33)) for _ in range(5)
        ]
        feeds[CUSTOMERS].append(
            (
                f"c{n}",
                f"u{skewed_key(400)}",
                skewed_key(num_zips),
                f"town {n % 4}",
                "BB",
            )
        )
        feeds[ORDERS].append(
            (order_id, f"c{n}", "delivered", purchased_at, *event_times[:4])
        )
        feeds[PAYMENTS].append(
            (order_id, 1, "card", rng.randrange(4), random_decimal(24, 28) * 100)
        )
        feeds[REVIEWS].append(
            (f"r{n}", order_id, rng.randrange(7), None, "so,\nso", *event_times[:2])
        )
        for order_item_id in range(1, rng.randrange(2, 7)):
            foreign_keys = (
                f"p{skewed_key(num_products)}",
                f"s{skewed_key(num_sellers - 5)}",
            )
            amounts = rng.choice(
                [(20, 4), (random_decimal(1, 9000), random_decimal(0, 1600))]
            )
            feeds[ORDER_ITEMS].append(
                line(
                    order_id, order_item_id, *foreign_keys, *amounts, due=event_times[4]
                )
            )
    return {feed: _corrupt_rows(rng, feed, rows) for feed, rows in feeds.items()}


def _corrupt_rows(rng, feed, rows):
    result = rows[:1]
    for row in rows[1:]:
        index = rng.randrange(len(row))
        edge_value = rng.choice(_EDGE_CASE_VALUES[feed.fields[index].type])
        variant = (*row[:index], edge_value, *row[index + 1 :])
        result += rng.choices(
            [[row], [row, row], [row, variant], [variant]], [80, 5, 9, 6]
        )[0]
    rng.shuffle(result)
    return result


def _to_csv_record(rng, feed, row):
    def format_field(field, value):
        if value is None:
            return r"\N"
        return (
            '"' + value.replace('"', '""') + '"'
            if field.type == "string"
            else str(value)
        )

    fields = [format_field(field, value) for field, value in zip(feed.fields, row)]
    if rng.random() < 0.08:
        fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_CSV_FIELDS)
    fields = rng.choices([fields, fields[:-1], [*fields, ""]], [96, 2, 2])[0]
    return ",".join(fields) + rng.choice(["", "\r"])
