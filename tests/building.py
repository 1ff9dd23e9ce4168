"""Builders for small test inputs. All ids, names and places are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.sources.feeds import CUSTOMERS, ORDERS, Feed
from vitrine.sources.inputs import SCHEMAS

TODAY = date(2026, 6, 15)
LONG_AGO = datetime(2026, 2, 1)


def days_ago(days: int, hour: int = 12) -> datetime:
    """Return a naive datetime ``days`` days before ``TODAY``. All naive datetimes in the tests are UTC."""
    return datetime(TODAY.year, TODAY.month, TODAY.day, hour) - timedelta(days)


def customer(
    key, state="SP", seq=1, person="p", landed=LONG_AGO, city="vila nova"
) -> tuple:
    return (key, person, "01000", city, state, landed, seq)


def order(
    key, customer_id, purchased_at, seq=1, status="delivered", landed=LONG_AGO
) -> tuple:
    return (key, customer_id, status, purchased_at, None, None, None, None, landed, seq)


def make_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_customers_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, CUSTOMERS.stamped_schema)


def make_orders_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, ORDERS.stamped_schema)


def catalog_entry(
    product, sources=None, contract=None, deadline="06:00", consumers=None, domain="odd"
) -> tuple:
    sla = {"frequency": "daily", "deadline_utc": deadline}
    return (product, domain, None, None, None, sources, sla, consumers, contract)


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)


def write_text(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_delivery(path: Path, feed: Feed, *rows: tuple) -> None:
    """Write a CSV delivery for the feed, including the ingestion metadata columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [feed.stamped_schema.names, *rows]
        )
