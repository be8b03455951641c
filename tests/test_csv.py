"""Tests for CSV ingestion. All records, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stallbook.plans.build import build_from_staging
from stallbook.plans.staging import record_audit_trail, stage_delivery, staging_account
from stallbook.schema import (
    CSV_RECORDS,
    FEEDS,
    ORDER_ITEMS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
)
from stallbook.session import settings
from stallbook.sources.csv import feed_records, read_delivery, split_records
from stallbook.sources.csv_files import read_csv_files
from stallbook.sources.export import export_path
from tests.markets import make_df, records
from tests.support import final_plan, rows_of

UNPARSABLE = object()
EDGE_CASE_CHARS = "a ,\"\r\t\\N#'é📦\ufeff\uffff\u2028"


def make_landing_df(spark, **texts_by_feed):
    return make_df(spark, CSV_RECORDS, records(texts_by_feed))


def generate_csv_records(alphabet, widths):
    """Return random rows and their CSV text, with or without a trailing carriage return."""
    rng = random.Random(0)
    rows, texts = [], []
    for width in rng.choices(widths, k=3000):
        fields = [
            "".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(width)
        ]
        rows.append([*fields[:-1], fields[-1].rstrip("\r")])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(rows[-1])
        texts.append(buffer.getvalue()[: rng.choice([-1, -2])])
    return rows, texts


def test_split_records_round_trips_csv_writer_output(spark):
    rows, texts = generate_csv_records(EDGE_CASE_CHARS + "\n\0", widths=[3, 4, 4, 4, 5])
    rows, texts = [*rows, ["", "", "", "\r"]], [*texts, ',,,"\r"\r']
    parsed = (
        split_records(make_landing_df(spark, sellers=texts))
        .orderBy("record_id")
        .collect()
    )
    assert [row.fields for row in parsed] == [
        row if len(row) == 4 else None for row in rows
    ]
    assert [row.ragged for row in parsed] == [len(row) != 4 for row in rows]


@pytest.mark.parametrize("split_bytes", ["128m", "9k"])
def test_records_are_preserved_across_input_splits(spark, tmp_path, split_bytes):
    _, texts = generate_csv_records(EDGE_CASE_CHARS + "\n\0", widths=[6, 7, 7, 8])
    texts = ["header", "", 'a,"' + "line\n" * 5000 + '"', *texts]
    (tmp_path / f"{REVIEWS.name}.csv").write_bytes(
        "".join(f"{t}\n" for t in texts).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        raw_records = read_csv_files(spark, str(tmp_path))
    assert rows_of(raw_records, "record_no", "record_text") == list(
        enumerate(texts, start=1)
    )


def test_every_file_is_assigned_to_one_feed_or_reported(spark, tmp_path, store):
    wide_record = "," * 1_000_001
    files = {
        "Sellers 2+.CSV": f'h\ns1,1,x,SP\n\ns2,zz,"y",SP\r\n{wide_record}\n',
        "feed=sellers/A_orders.csv": "h\ns1,01,x,SP\n",
        "orders_payments.csv": "h\no1\n",
        "sellers.txt": "h\ns3,1,x,SP\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    staged = stage_delivery(spark, str(tmp_path / "in"), str(tmp_path / "staged"))

    assert rows_of(record_audit_trail(staged).drop("feed")) == [
        ("A_orders.csv", 2, "staged", None),
        ("Sellers 2+.CSV", 2, "repeated_key", "s1,1,x,SP"),
        ("Sellers 2+.CSV", 3, "ragged", ""),
        ("Sellers 2+.CSV", 4, "unparsable", 's2,zz,"y",SP\r'),
        ("Sellers 2+.CSV", 5, "ragged", wide_record),
    ]
    assert rows_of(staged.read("file_problems")) == [
        ("ambiguous", "orders_payments.csv", None),
        *sorted(("missing", None, feed.name) for feed in FEEDS if feed is not SELLERS),
        ("unmatched", "sellers.txt", None),
    ]
    with pytest.raises(FileNotFoundError, match="translation"):
        build_from_staging(staged, store)


def test_split_records_handles_very_large_records(spark):
    text = 'a, "b"\n' * 100_000
    long_record = '"' + text.replace('"', '""') + '",x'
    wide_record = "a," * 50_000
    parsed = split_records(
        make_landing_df(
            spark, translation=[long_record, wide_record, ""], coupons=["a,b"]
        )
    )
    fields = [row.fields for row in parsed.orderBy("record_id").collect()]
    assert fields == [[text, "x"], None, None, None]


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "product_id",
            {"": "", r"\N": None, r'"\N"': None, "NULL": "NULL", " a ": " a "},
        ),
        (
            "order_item_id",
            {"01037": 1037, "-2147483648": -(2**31), "": 0, r"\N": None}
            | dict.fromkeys(
                ["2147483648", "+1", " 1", "1.0", "x", "-", '"1\n"', "١"], UNPARSABLE
            ),
        ),
        (
            "price",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "7": 7,
                "": 0,
                r"\N": None,
            }
            | dict.fromkeys(
                ["99999999.995", '"1,5"', ".5", "5.", "1e2", "NaN", "$ 9"], UNPARSABLE
            ),
        ),
        (
            "shipping_limit_date",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
            | dict.fromkeys(["", r"\N", "0000-00-00 00:00:00"])
            | dict.fromkeys(["2023-02-29 00:00:00", "2024-01-01 24:00:00"], UNPARSABLE)
            | dict.fromkeys(
                ["2024-01-01", "2024-1-1 00:00:00", "2024-01-01T00:00:00"], UNPARSABLE
            ),
        ),
    ],
)
def test_fields_are_cast_or_flagged_unparsable(spark, column, readings):
    texts = [
        ",".join(text if name == column else r"\N" for name in ORDER_ITEMS.columns)
        for text in readings
    ]
    parsed = feed_records(
        make_landing_df(spark, order_items=texts), ORDER_ITEMS
    ).orderBy("record_id")
    assert [(row[column], row.unparsable) for row in parsed.collect()] == [
        (None, True) if value is UNPARSABLE else (value, False)
        for value in readings.values()
    ]


def test_blank_field_policies(spark):
    landing = make_landing_df(spark, products=['p,"",1,1,1,,1,1,1'])
    columns = ("product_category_name", "product_weight_g", "unparsable")
    assert rows_of(feed_records(landing, PRODUCTS, "zero"), *columns) == [
        ("", 0, False)
    ]
    assert rows_of(feed_records(landing, PRODUCTS, "null"), *columns) == [
        (None, None, False)
    ]
    with pytest.raises(ValueError, match="blanks"):
        feed_records(landing, PRODUCTS, "skip")


def test_filters_do_not_duplicate_split_expression_in_plan(spark, sample_dir):
    parsed = read_delivery(spark, sample_dir, ORDER_ITEMS)
    plan = final_plan(
        parsed.where("NOT unparsable AND price > 0 AND order_id IS NOT NULL")
    )
    assert plan.count("regexp_extract_all") == 1


def test_reads_gzipped_nested_and_bom_crlf_files(spark, tmp_path):
    (tmp_path / "name_translation.csv").write_bytes(
        '\ufeffa,b\r\n"pêra",pear\r\n'.encode()
    )
    (tmp_path / "week 2").mkdir()
    (tmp_path / "week 2/translation.csv.gz").write_bytes(
        gzip.compress(b"a,b\nuva,grape\nfigo\n")
    )
    parsed = read_delivery(spark, str(tmp_path), TRANSLATION)
    assert rows_of(parsed, *TRANSLATION.columns, "ragged", "record_text") == [
        ("pêra", "pear", False, '"pêra",pear\r'),
        ("uva", "grape", False, "uva,grape"),
        (None, None, True, "figo"),
    ]
    assert parsed.where("ragged").count() == 1
    assert read_delivery(spark, str(tmp_path), SELLERS).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir"])
def test_csv_files_and_landing_table_stage_identically(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    (tmp_path / "files").mkdir()
    landing = pq.read_table(export_path(data_dir, CSV_RECORDS)).to_pandas()
    for name, file_records in landing.sort_values("record_no").groupby("file_name"):
        (tmp_path / "files" / name).write_bytes(
            "".join(file_records.record_text + "\n").encode()
        )

    from_files = stage_delivery(spark, str(tmp_path / "files"), str(tmp_path / "a"))
    from_table = stage_delivery(spark, data_dir, str(tmp_path / "b"))
    assert rows_of(staging_account(from_files)) == rows_of(staging_account(from_table))
    for feed in FEEDS:
        assert rows_of(from_files.read(feed.name)) == rows_of(
            from_table.read(feed.name)
        )
