"""Tests that the code paths for large lookups and vocabularies return the same results as those for small ones."""

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.operators import encoding
from holdfast.operators.joins import BROADCAST_CONFIG_KEY, lookup_join
from holdfast.queries import ingestion, preparation, retention, serving
from holdfast.session import default_settings
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def nothing_fits_broadcast(spark):
    with default_settings(
        spark, {BROADCAST_CONFIG_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_keys(
    spark, nothing_fits_broadcast, many_partitions, how
):
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN id END AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_assignments = joined_df.withColumn(
        "task", spark_partition_id()
    ).toPandas()
    assert partition_assignments[partition_assignments.key == 7].task.nunique() > 1


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (preparation.category_vocabulary, preparation.VOCABULARY_SQL),
        (preparation.one_hot_encode_requests, preparation.ONE_HOT_REQUESTS_SQL),
        (preparation.label_encode_customers, preparation.LABEL_CODES_SQL),
        (serving.unseen_request_categories, serving.UNSEEN_VALUES_SQL),
        (ingestion.audit_customer_files, ingestion.FILE_AUDIT_SQL),
        (retention.rescore_updated_customers, retention.RISK_CHANGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_above_broadcast_and_inline_thresholds(
    spark, odd_data, monkeypatch, nothing_fits_broadcast, many_partitions, query, sql
):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", 8)
    assert_same_rows(query(spark, odd_data), run_sql(sql, odd_data))
