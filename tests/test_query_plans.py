"""Tests for physical plan properties that timings on small datasets would not reveal."""

import re

import pytest

from holdfast.models.preparation import Preparation
from holdfast.operators.cleaning import get_labeled_customers
from holdfast.operators.joins import BROADCAST_CONFIG_KEY, prepare_lookup_join
from holdfast.operators.splitting import with_sides
from holdfast.queries import (
    data_folder,
    evaluation,
    preparation,
    retention,
    serving,
    valuation,
)
from holdfast.session import default_settings
from holdfast.sources.merge_table import BUCKET_BYTES, MergeTable

MAX_JIT_METHOD_BYTES = 8000
NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def capture_explain(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def training_rows(spark, data_dir):
    features = get_labeled_customers(
        data_folder.load_subscriber_features(spark, data_dir)
    )
    return Preparation.fit(features).design_table(
        with_sides(features), ["customer_id", "side"]
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (training_rows, 0),
        (preparation.label_encode_customers, 0),
        (serving.align_requests_to_model, 1),
        (retention.risk_value_matrix, 1),
        (evaluation.backtest_saved_churn_model, 3),
    ],
)
def test_wide_queries_fit_jit_limit_and_avoid_extra_shuffles(
    spark, small_data, capsys, query, shuffles
):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = query(spark, small_data)
        plan = capture_explain(result, capsys)
        codegen = capture_explain(result, capsys, "codegen")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen)))
        < MAX_JIT_METHOD_BYTES
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data, capsys):
    histogram_plan = capture_explain(valuation.ltv_histogram(spark, small_data), capsys)
    assert (
        "ReadSchema: struct<tenure:int,contract:string,monthly_charges:double>"
        in histogram_plan
    )
    metrics_plan = capture_explain(
        evaluation.classification_metrics(spark, small_data), capsys
    )
    assert "In(churned, [0,1])" in metrics_plan and "customer_id" not in metrics_plan


def test_exact_roc_auc_shuffles_scores_once(spark, small_data, capsys):
    with default_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        plan = capture_explain(evaluation.roc_auc(spark, small_data), capsys)
    assert (
        len(re.findall(r"^\(\d+\) Exchange\nInput .*probability", plan, re.MULTILINE))
        == 1
    )


@pytest.mark.parametrize("merges", [1, 2])
def test_merge_table_read_uses_one_join_and_shuffles_only_changes(
    spark, output, capsys, merges
):
    table = MergeTable(
        spark, output, "key bigint, version bigint, value string", "key", ["version"]
    )
    table.replace(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"),
        size=2 * BUCKET_BYTES,
    )
    for version in range(merges):
        table.merge(
            spark.range(4998, 5001).selectExpr(
                "id AS key", f"{version}L AS version", "'new' AS value"
            )
        )
    with default_settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        plan = capture_explain(table.read(), capsys)
        assert table.read().selectExpr(
            "count(*)", "count_if(value = 'new')"
        ).first() == (5001, 3)
    assert re.findall(r"^\(\d+\) (Exchange|\w+Join)", plan, re.MULTILINE) == [
        "Exchange",
        "SortMergeJoin",
    ]
    assert (
        "SelectedBucketsCount: 3 out of 3" in plan and "ENSURE_REQUIREMENTS" not in plan
    )
    assert not spark.catalog.listTables(pattern="holdfast_*")


def test_large_static_lookup_is_not_shuffled_for_small_batch(spark, capsys):
    with default_settings(
        spark, {**NO_AQE_OR_BROADCAST_SETTINGS, BROADCAST_CONFIG_KEY: "1000"}
    ):
        join = prepare_lookup_join(
            spark.range(5000).selectExpr("id", "-id AS value"), "id"
        )
        assert not re.search(
            r"^\(\d+\) Exchange",
            capture_explain(join(spark.range(3)), capsys),
            re.MULTILINE,
        )
        assert [join(spark.range(batch_size)).count() for batch_size in (3, 300)] == [
            3,
            300,
        ]
