"""Test that a heavily duplicated row is split across tasks when dedup or mixing results are shuffle-joined back."""

import pytest
from pyspark.sql.functions import count, floor, lit

from tests.comparing import CLUSTER_LIKE_CONF, physical_plan, session_settings
from vitrine.llm import mixing, simhash
from vitrine.llm.tables import document_key, alias_columns
from vitrine.operators import skew
from vitrine.sources.scratch import materialize

N_ROWS = 20_000

SKEW_SPLIT_CONF = CLUSTER_LIKE_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def run_dedup(docs):
    return simhash.deduplicate_by_group(
        docs, docs.select(*alias_columns(**document_key(), is_first=lit(True)))
    )


def run_mixing(docs):
    keys_df = docs.select(*alias_columns(**document_key("source")))
    plan = keys_df.groupBy(*keys_df.columns).agg(
        lit(1).alias("copies"), floor(count("*") / 2).alias("n_extra")
    )
    return mixing.apply_mix(docs, materialize(plan))


@pytest.mark.parametrize(
    ("decide", "n_expected"),
    [(run_dedup, N_ROWS // 2 + 1), (run_mixing, N_ROWS * 5 // 4)],
)
def test_both_joins_split_skewed_partitions(spark, monkeypatch, decide, n_expected):
    docs = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id * (id % 2) AS doc_id",
        "'text' AS text",
        "'web' AS source",
        "md5(string(id)) AS other",
    )
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
    with session_settings(spark, SKEW_SPLIT_CONF):
        result_df = decide(docs)
        assert len(result_df.collect()) == n_expected
        assert physical_plan(result_df).count("Join(skew=true)") == 2
