"""Skew tests: no report's shuffle should send all rows of a hot key to one task. The hot-key rows are synthetic."""

import inspect

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence, xxhash64

from tests.building import LONG_AGO, TODAY, customer, days_ago, make_df, order
from tests.comparing import shuffle_sizes
from vitrine.sources.inputs import SCHEMAS, read_input

HOT_ROWS = 20_000

# With eight tasks, each should get about 1/8 of a shuffle. Shuffles with only a few groups are too small to balance.
MAX_PARTITION_SHARE = 0.2
SMALL_SHUFFLE_BYTES = 100_000

YESTERDAY_NOON = days_ago(1)

# Template rows to replicate for each table, paired with the columns that get a distinct value in every copy.
HOT_GROUPS = {
    "raw_customers": [
        (customer("guest"), ["customer_unique_id", "customer_city", "landing_seq"]),
        (customer(None, person="everyone"), ["customer_id", "landing_seq"]),
    ],
    "raw_orders": [
        (order(None, "guest", YESTERDAY_NOON), ["order_id", "landing_seq"]),
        (order(None, None, YESTERDAY_NOON), ["order_id", "landing_seq"]),
        (order("resent", None, YESTERDAY_NOON), ["customer_id", "landing_seq"]),
    ],
    "landing_lines": [(("orders/huge.csv", 0, ""), ["line_no", "line_text"])],
    "product_records": [
        ((0, "checkout_reach_v2", TODAY, YESTERDAY_NOON, '{"extra": 1}'), ["record_id"])
    ],
    "access_log": [
        (
            (0, YESTERDAY_NOON, "crm-consumer", "shop", "orders", "SELECT", LONG_AGO),
            ["event_id"],
        )
    ],
    "api_requests": [
        (
            (0, YESTERDAY_NOON, "portal", "/clientes/ativos", "SP", 9, LONG_AGO),
            ["request_id"],
        )
    ],
}


@pytest.fixture(scope="module")
def skewed_dir(spark, test_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    for table, schema in SCHEMAS.items():
        df = read_input(spark, str(test_data / "sf0.001"), table)
        for group_id, (row, varying_cols) in enumerate(HOT_GROUPS.get(table, [])):
            hashed_cols = {
                name: F.abs(xxhash64("n", lit(group_id))).cast(dict(df.dtypes)[name])
                for name in varying_cols
            }
            replicated_df = make_df(spark, [row], schema).withColumn(
                "n", explode(sequence(lit(1), lit(HOT_ROWS)))
            )
            df = df.unionByName(replicated_df.withColumns(hashed_cols).drop("n"))
        df.write.parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)


def largest_partition_share(df):
    shuffles = [
        sizes for sizes in shuffle_sizes(df) if sum(sizes) > SMALL_SHUFFLE_BYTES
    ]
    return max((max(sizes) / sum(sizes) for sizes in shuffles), default=0)


def test_detects_skew_in_window_partitioned_by_customer(spark, skewed_dir):
    orders_df = read_input(spark, skewed_dir, "raw_orders")
    assert (
        largest_partition_share(
            orders_df.withColumn(
                "n", count("*").over(Window.partitionBy("customer_id"))
            )
        )
        > MAX_PARTITION_SHARE
    )
