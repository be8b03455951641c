"""Read plain CSV files as raw text records, each tagged with its feed, file and position.

A file is read if it has a `.csv` extension (case-insensitive, optionally compressed). Its feed
comes from a parent folder `feed=<name>`, or else from the single feed name in its file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    replace,
    size,
    struct,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from stallbook.schema import CSV_RECORDS, FEEDS, Field, Table
from stallbook.session import stored

FILE_PROBLEMS = Table(
    "file_problems", (Field("problem"), Field("file_name"), Field("feed"))
)

_CSV_GLOB = "*.[cC][sS][vV]{,.*}"
_CSV_PATTERN = r"\.csv(\..*)?$"


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files that match exactly one feed as a landing table with null record ids.

    A record ends at each line feed that follows an even number of quotes, and its text is kept
    verbatim. Large files are split across tasks. A split cannot tell whether it starts inside a
    quoted field, so records are counted for both cases, and the quote parity of the preceding
    splits determines which count applies.
    """
    lines = stored(_read_numbered_lines(spark, folder), "lines")
    preceding = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    records_started = "if(opens_quoted = 1, odd_lines, line - odd_lines)"
    splits = (
        lines.groupBy("path", "split")
        .agg(
            *map(
                expr, ["sum(flips) flips", "max(line) line", "max(odd_lines) odd_lines"]
            )
        )
        .withColumn("opens_quoted", zeroifnull(F.sum("flips").over(preceding)) % 2)
        .withColumn(
            "records_before", zeroifnull(F.sum(expr(records_started)).over(preceding))
        )
        .filter(size(_candidate_feeds()) == 1)
        .withColumns({"feed": _candidate_feeds()[0], "file_name": _file_name()})
        .drop("flips", "line", "odd_lines")
    )
    record_lines = lines.join(stored(splits, "splits"), ["path", "split"]).selectExpr(
        "*",
        "bigint(NULL) AS record_id",
        f"int(records_before + {records_started}) AS record_no",
        "odd = opens_quoted AND flips = 0 AS is_whole",
    )
    sorted_lines = array_sort(collect_list(struct("split", "line", "record_text")))
    multiline_records = (
        record_lines.filter("NOT is_whole")
        .groupBy("path", *CSV_RECORDS.columns[:-1])
        .agg(array_join(sorted_lines.record_text, "\n").alias("record_text"))
    )
    return (
        record_lines.filter("is_whole")
        .select(*CSV_RECORDS.columns)
        .union(multiline_records.drop("path"))
    )


def file_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Report 'unmatched' or 'ambiguous' files, and feeds whose files are 'missing'."""
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files = listing.select(col("_metadata.file_path").alias("path")).select(
        _file_name().alias("file_name"), _candidate_feeds().alias("feeds")
    )
    unassigned = files.filter("size(feeds) <> 1").selectExpr(
        "if(size(feeds) = 0, 'unmatched', 'ambiguous') AS problem",
        "file_name",
        "string(NULL) feed",
    )
    expected_feeds = spark.range(1).select(explode(_feed_names()).alias("feed"))
    received_feeds = (
        files.filter("size(feeds) = 1").selectExpr("feeds[0] AS feed").distinct()
    )
    missing = expected_feeds.join(received_feeds, "feed", "left_anti")
    return unassigned.union(missing.selectExpr("'missing'", "NULL", "feed"))


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines, numbered per split, with `odd` set if they follow an odd number of quotes."""
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True
    )
    with_metadata = lines.selectExpr(
        "value AS record_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "timestampadd(SECOND, unix_seconds(_metadata.file_modification_time),"
        " TIMESTAMP_NTZ '1970-01-01') AS received_at",
        "monotonically_increasing_id() AS place",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )
    window = Window.partitionBy("path", "split").orderBy("place")
    return (
        with_metadata.withColumn(
            "odd", (F.sum("flips").over(window) - col("flips")) % 2
        )
        .withColumns(
            {"line": count("*").over(window), "odd_lines": F.sum("odd").over(window)}
        )
        .drop("place")
    )


def _feed_names() -> Column:
    return lit([feed.name for feed in FEEDS])


def _file_name() -> Column:
    return url_decode(replace(substring_index("path", "/", -1), lit("+"), lit("%2B")))


def _candidate_feeds() -> Column:
    """Return an array of the feeds that match the file at `path`."""
    folder_feed = regexp_extract("path", "/feed=([^/]+)/[^/]*$", 1)
    file_name = lower(_file_name())

    def matches_feed(feed: Column) -> Column:
        is_match = when(folder_feed == "", file_name.contains(feed)).otherwise(
            feed == folder_feed
        )
        return file_name.rlike(_CSV_PATTERN) & is_match

    return F.filter(_feed_names(), matches_feed)
