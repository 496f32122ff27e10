"""Tests for merge tables, sinks and the shared checkpoint directory, including write failure handling."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from holdfast.errors import HoldfastError
from holdfast.session import materialize, get_shared_dir, create_literal_df
from holdfast.sources import merge_table
from holdfast.sources.merge_table import MergeTable
from holdfast.sources.sinks import (
    CatalogSink,
    CsvSink,
    JdbcSink,
    ParquetSink,
    overwrite_with_fallback,
    resolve_sink,
)
from tests.odd_rows import EDGE_CASE_TEXTS

VERSIONED_SCHEMA = "key int, version int, value string"


def inject_read_failure(df):
    return df.repartition(1).selectExpr(
        "key", "version", "string(raise_error(concat('unreadable ', value))) AS value"
    )


@pytest.mark.parametrize("compact_at_share", [0.5, 1000])
def test_merge_keeps_latest_records_with_out_of_order_and_duplicate_changes(
    spark, output, monkeypatch, compact_at_share
):
    monkeypatch.setattr(merge_table, "COMPACT_AT_SHARE", compact_at_share)
    rng = random.Random(5)
    initial_rows = [(key, None, "initial") for key in range(0, 40, 2)]
    changes = [
        (rng.randrange(30), version, rng.choice(["a", "b", None]))
        for version in range(60)
    ]
    expected = {row[0]: row for row in initial_rows + changes}

    table = MergeTable(spark, output, VERSIONED_SCHEMA, "key", ["version"])
    table.replace(create_literal_df(spark, initial_rows, VERSIONED_SCHEMA))
    rng.shuffle(changes)
    for batch in (changes[:25], changes[20:], changes[:5]):
        table.merge(create_literal_df(spark, batch, VERSIONED_SCHEMA))
    assert sorted(table.read().collect()) == sorted(expected.values())


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, output):
    table = MergeTable(spark, output, VERSIONED_SCHEMA, "key", ["version"])
    assert table.read().collect() == []
    table.merge(create_literal_df(spark, [(1, 1, "old")], VERSIONED_SCHEMA))
    update_df = create_literal_df(spark, [(1, 2, "new")], VERSIONED_SCHEMA)
    with pytest.raises(PySparkException):
        table.merge(inject_read_failure(update_df))
    assert table.read().collect() == [(1, 1, "old")]
    table.merge(update_df)
    assert table.read().collect() == [(1, 2, "new")]


def test_csv_round_trip_preserves_special_characters_and_precision(spark, output):
    rng = random.Random(6)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "null",
        "\0",
        "é",
        chr(0xFEFF),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)),
    ]
    rows = [
        (text, index, rng.random() * 10.0 ** rng.randint(-20, 20), text)
        for index, text in enumerate(texts)
    ]
    stored_df = CsvSink(output).replace(
        create_literal_df(
            spark, rows, "first string, number int, amount double, last string"
        )
    )
    assert stored_df.orderBy("number").collect() == [
        (text or None, *numbers, text or None) for text, *numbers, _ in rows
    ]


def test_resolve_sink_selects_sink_by_prefix():
    assert resolve_sink("table:sales.customers") == CatalogSink("sales.customers")
    assert resolve_sink("jdbc:example://host/db#accounts") == JdbcSink(
        "jdbc:example://host/db", "accounts"
    )
    assert resolve_sink("/data/customers") == ParquetSink("/data/customers")


def test_catalog_sink_overwrites_table_and_reports_row_count(spark, output):
    for rows in ([(1, 1, "a"), (2, 1, "b")], [(3, 1, "c")]):
        load_result = overwrite_with_fallback(
            create_literal_df(spark, rows, VERSIONED_SCHEMA),
            CatalogSink("loaded"),
            CsvSink(output),
        )
        assert (
            load_result.sink,
            load_result.row_count,
            load_result.target_failure,
        ) == ("catalog", len(rows), None)
    assert not Path(output).exists()


def test_jdbc_failure_falls_back_to_csv_and_reports_cause(spark, output):
    load_result = overwrite_with_fallback(
        create_literal_df(spark, [(1, 1, "a")], VERSIONED_SCHEMA),
        resolve_sink("jdbc:absent:db"),
        CsvSink(output),
    )
    assert (load_result.sink, load_result.rows.collect()) == ("csv", [(1, 1, "a")])
    assert "No suitable" in load_result.target_failure


def test_read_failure_raises_and_leaves_fallback_unchanged(spark, output):
    df = create_literal_df(spark, [(1, 1, "a")], VERSIONED_SCHEMA)
    fallback_sink = CsvSink(f"{output}/fallback")
    existing_df = fallback_sink.replace(df)
    with pytest.raises(PySparkException, match="unreadable"):
        overwrite_with_fallback(
            inject_read_failure(df), ParquetSink(f"{output}/target"), fallback_sink
        )
    assert existing_df.collect() == [(1, 1, "a")]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (stored_file,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in stored_file


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
