"""Reading listing deliveries.

A delivery is a headed, quoted UTF-8 CSV file per scrape.  The bronze table
keeps the 17 source columns as text (``votes`` as ``bigint``) plus two audit
columns, ``ingested_at`` (one stamp per load) and ``source_file`` (the file's
base name).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The 17 source columns in file order, with the safe names used from bronze on.
SOURCE_COLUMNS = [
    "url",
    "address",
    "name",
    "online_order",
    "book_table",
    "rate",
    "votes",
    "phone",
    "location",
    "rest_type",
    "dish_liked",
    "cuisines",
    "approx_cost_for_two",
    "reviews_list",
    "menu_item",
    "listed_in_type",
    "listed_in_city",
]

# Delivered headers that contain brackets, and the names bronze gives them.
BRACKETED_HEADERS = {
    "approx_cost(for two people)": "approx_cost_for_two",
    "listed_in(type)": "listed_in_type",
    "listed_in(city)": "listed_in_city",
}

# Field values read as missing (NULL), as a pandas-style CSV reader does.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

BRONZE_COLUMNS = SOURCE_COLUMNS + ["ingested_at", "source_file"]

_RENAMED = {v: k for k, v in BRACKETED_HEADERS.items()}

# Schema of a delivered file by its own headers; every field is read as text so
# that missing-value tokens can be recognised before ``votes`` is cast.
DELIVERED_SCHEMA = StructType(
    [StructField(_RENAMED.get(c, c), StringType(), True) for c in SOURCE_COLUMNS]
)


def missing_to_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole field equals a missing-value token; otherwise the
    field unchanged, padding included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(list(tokens)), c)


def rename_columns(df: DataFrame, mapping: dict[str, str] = BRACKETED_HEADERS) -> DataFrame:
    """Give the bracketed delivery headers their safe names."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def audit_columns(df: DataFrame, ingested_at: Column | _dt.datetime, source_file: Column | None = None) -> DataFrame:
    """Add the load stamp (one value for the whole load) and the base name of
    the file each row came from (taken from the file-source metadata unless a
    column is given)."""
    stamp = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at)
    src = source_file if source_file is not None else F.col("_metadata.file_name")
    return df.withColumns({"ingested_at": stamp.cast("timestamp_ntz"), "source_file": src})


def csv_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered listing CSV files with a declared schema (no inference).

    Quoted commas, doubled quotes, backslashes and line breaks inside quotes
    survive; missing-value tokens become NULL; the bracketed headers are
    renamed; ``votes`` becomes ``bigint`` (non-numbers give NULL).  A file with
    quoted line breaks cannot be split, so each file is one task: deliveries
    should be many modest files, and bronze lands as Parquet for everything
    downstream.
    """
    raw = (
        spark.read.schema(DELIVERED_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    renamed = rename_columns(raw)
    cleaned = renamed.select(
        *[missing_to_null(c).alias(c) for c in SOURCE_COLUMNS],
        F.col("_metadata.file_name").alias("_file_name"),
    )
    return cleaned.withColumn("votes", F.col("votes").try_cast(LongType()))


def bronze_from_csv(spark: SparkSession, paths: str | list[str], ingested_at: _dt.datetime | Column) -> DataFrame:
    """The load step: scan the delivered files, rename, and stamp the audit
    columns.  One read-project plan; nothing is shuffled."""
    scanned = csv_scan(spark, paths)
    return audit_columns(scanned, ingested_at, F.col("_file_name")).select(*BRONZE_COLUMNS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_landing(listings: DataFrame) -> Column:
    """The latest ``landed_at`` of a landed-listings table, as a scalar
    subquery: the load stamp of a load made once every file has landed."""
    return listings.select(F.max("landed_at")).scalar()


def as_bronze(
    listings: DataFrame, ingested_at: Column | _dt.datetime | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """View a landed-listings table (source columns, ``source_file`` and
    ``landed_at``) as the bronze table.

    The load stamp defaults to the latest landing time, so rebuilding from the
    same files gives the same tables.  Columns named in ``keep`` are carried
    through after the others.
    """
    if ingested_at is None:
        stamp = latest_landing(listings)
    elif isinstance(ingested_at, Column):
        stamp = ingested_at
    else:
        stamp = F.lit(ingested_at)
    return listings.select(
        *SOURCE_COLUMNS,
        stamp.cast("timestamp_ntz").alias("ingested_at"),
        F.col("source_file"),
        *keep,
    )


def read_bronze(spark: SparkSession, data_dir: str, ingested_at: Column | _dt.datetime | None = None) -> DataFrame:
    """The landed listings of ``data_dir`` viewed as the bronze table."""
    return as_bronze(read_table(spark, data_dir, "listings_raw"), ingested_at)
