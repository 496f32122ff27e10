"""Streaming jobs produce the same tables regardless of input batching, ordering, duplicates or restarts."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.errors import MissingModelError
from holdfast.operators.joins import BROADCAST_CONFIG_KEY
from holdfast.queries import ingestion, serving, streams
from holdfast.queries.data_folder import path
from holdfast.schema import BILLING_EXPORT_SCHEMA, FILE_LINES_SCHEMA, REQUESTS_SCHEMA
from holdfast.session import default_settings
from holdfast.sources.reports import read_report
from holdfast.streaming import answers, customers, risk, runtime
from holdfast.streaming.runtime import TriggerConfig
from tests.builders import (
    CSV_HEADER,
    append_parquet_file,
    make_csv_line,
    make_customer,
    make_request,
)
from tests.compare import assert_same_rows, run_sql


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job with its input tables, streaming source table, result reader and reference SQL."""

    job: Callable
    tables: tuple[str, ...]
    streamed: str
    read: Callable
    sql: str


SCORING_INPUTS = (("score_requests", "churn_model"), "score_requests")
CASES = {
    "churn answers": StreamingCase(
        answers.stream_churn_answers,
        *SCORING_INPUTS,
        answers.read_churn_answers,
        serving.CHURN_PREDICTIONS_SQL,
    ),
    "latest risk": StreamingCase(
        risk.stream_latest_risk,
        *SCORING_INPUTS,
        risk.read_latest_risk,
        streams.LATEST_RISK_SQL,
    ),
    "daily risk": StreamingCase(
        risk.stream_daily_risk,
        *SCORING_INPUTS,
        risk.read_daily_risk,
        streams.DAILY_RISK_SQL,
    ),
    "value answers": StreamingCase(
        answers.stream_ltv_answers,
        ("score_requests", "ltv_model"),
        "score_requests",
        answers.read_ltv_answers,
        streams.COMBINED_LTV_PREDICTIONS_SQL,
    ),
    "list summaries": StreamingCase(
        answers.stream_batch_answers,
        ("batch_requests", "churn_model"),
        "batch_requests",
        answers.read_batch_answers,
        streams.BATCH_SUMMARIES_SQL,
    ),
    "calls": StreamingCase(
        answers.stream_call_answers,
        ("api_calls", "churn_model", "ltv_model"),
        "api_calls",
        answers.read_call_answers,
        serving.API_RESPONSES_SQL,
    ),
    "alerts": StreamingCase(
        risk.stream_alerts,
        ("score_requests", "subscribers", "churn_model"),
        "score_requests",
        risk.read_alerts,
        streams.RETENTION_ALERTS_SQL,
    ),
    "updates": StreamingCase(
        customers.stream_updates,
        ("subscribers", "subscriber_updates"),
        "subscriber_updates",
        customers.read_current_customers,
        ingestion.MERGED_CUSTOMERS_SQL,
    ),
    "files": StreamingCase(
        partial(customers.stream_files, source_format="lines"),
        ("extract_lines",),
        "extract_lines",
        partial(customers.read_loaded_customers, source_format="lines"),
        ingestion.INGESTED_FILES_SQL,
    ),
}


def split_into_overlapping_batches(table: pa.Table) -> list[pa.Table]:
    """Return shuffled batches that cover every row, some two or three times. CSV files are never split."""
    table = table.take(np.random.default_rng(7).permutation(len(table)))
    buckets = (
        table["file_id"].to_numpy()
        if "file_id" in table.column_names
        else np.arange(len(table))
    ) % 3
    first, second, third = (table.filter(buckets == bucket) for bucket in range(3))
    return [pa.concat_tables([third, second]), pa.concat_tables([first, second, first])]


def crash_after_each_increment(patch):
    """Make streams fail after a micro-batch is written but before it is committed, which forces a replay."""

    def start_with_crash(stream_df, process_batch, *args):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return runtime.start(stream_df, process_and_crash, *args)

    for module in (answers, customers, risk):
        patch.setattr(module, "start", start_with_crash)


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_output_is_exactly_once_with_replays_and_duplicates(
    spark, small_data, tmp_path, output, monkeypatch, case
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    input_paths = [
        str(input_dir) if name == case.streamed else path(small_data, name)
        for name in case.tables
    ]
    first_batch, second_batch = split_into_overlapping_batches(
        pq.read_table(path(small_data, case.streamed))
    )

    pq.write_table(first_batch, input_dir / "early.parquet")
    case.job(spark, *input_paths, output).awaitTermination()
    pq.write_table(second_batch, input_dir / "late.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        crash_after_each_increment(patch)
        case.job(spark, *input_paths, output).awaitTermination()
    case.job(spark, *input_paths, output).awaitTermination()

    assert_same_rows(case.read(spark, output), run_sql(case.sql, small_data))


def test_running_stream_quarantines_invalid_rows_and_logs_each_micro_batch(
    spark, small_data, tmp_path, output
):
    invalid_request = make_request(2, senior_citizen=5)
    for rows in (
        [make_request(1), invalid_request],
        [invalid_request, make_request(3)],
    ):
        input_dir = append_parquet_file(rows, REQUESTS_SCHEMA, tmp_path / "inbox")
    trigger = TriggerConfig(interval="100 milliseconds", files_per_increment=1)
    query = answers.stream_churn_answers(
        spark, input_dir, path(small_data, "churn_model"), output, trigger
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    (rejected,) = spark.read.parquet(f"{output}/quarantine").collect()
    assert (rejected.request_id, rejected.senior_citizen, rejected.failed_fields) == (
        2,
        5,
        ["senior_citizen"],
    )
    logs = [
        read_report(spark, str(log_dir))
        for log_dir in sorted(Path(output, "log").iterdir())
    ]
    assert [(log["requests"], log["scored"]) for log in logs] == [(2, 1), (1, 1)]


def test_skewed_key_is_deduplicated_across_tasks_without_python_udfs(
    spark, small_data, tmp_path, output, capsys
):
    for request_id in range(6):
        input_dir = append_parquet_file(
            [make_request(7)] * 2000 + [make_request(request_id)],
            REQUESTS_SCHEMA,
            tmp_path / "inbox",
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        query = answers.stream_churn_answers(
            spark, input_dir, path(small_data, "churn_model"), output
        )
    query.awaitTermination()

    assert sorted(
        row.request_id for row in answers.read_churn_answers(spark, output).collect()
    ) == [*range(6), 7]
    assert [
        operator["numRowsUpdated"]
        for operator in query.recentProgress[0]["stateOperators"]
    ] == [7, 12]
    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and not re.search("Python|Arrow", plan)


def test_new_csv_files_are_loaded_regardless_of_modification_time(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    customers.stream_files(spark, str(input_dir), output).awaitTermination()
    assert customers.read_loaded_customers(spark, output).count() == 0

    (input_dir / "new.csv").write_text(f"{CSV_HEADER}\n{make_csv_line('a')}\n")
    customers.stream_files(spark, str(input_dir), output).awaitTermination()
    (input_dir / "restored.csv").write_text("tenure,customer_id\n1,2,3\n5,b\n")
    os.utime(input_dir / "restored.csv", (1, 1))
    customers.stream_files(spark, str(input_dir), output).awaitTermination()

    loaded_df = customers.read_loaded_customers(spark, output).select(
        "customer_id", "line_no", "tenure"
    )
    assert sorted(loaded_df.collect()) == [("a", 1, 9), ("b", 2, 5)]
    assert spark.read.parquet(f"{output}/quarantine").select(
        "line_no", "line"
    ).collect() == [(1, "1,2,3")]


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_CONFIG_KEY: "-1"}], ids=["broadcast", "shuffled"]
)
def test_loads_file_lines_split_across_micro_batches(spark, tmp_path, output, settings):
    lines_by_file = {
        1: ["customer_id,tenure", "a,1", "b,2,surplus", "", "c,3"],
        2: ["tenure,customer_id", "4,d", "5,e"],
        3: ["customer_id", "f"],
        4: ["a header that never arrives", "g"],
    }
    batches = [
        [(1, 1), (1, 2), (2, 0), (2, 1), (2, 1), (4, 1)],
        [(1, 0), (1, 1), (1, 3), (3, 0), (3, 1)],
        [(1, 2), (1, 4), (2, 0), (2, 1), (2, 2)],
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        rows = [
            {
                "file_id": file_id,
                "line_no": line_no,
                "line": lines_by_file[file_id][line_no],
            }
            for file_id, line_no in batch
        ]
        pq.write_table(pa.Table.from_pylist(rows), input_dir / f"{batch_id}.parquet")
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    with default_settings(spark, settings):
        query = customers.stream_files(
            spark,
            str(input_dir),
            output,
            "lines",
            pace=TriggerConfig(files_per_increment=1),
        )
        query.awaitTermination()

    loaded_df = spark.read.parquet(f"{output}/customers").select(
        "customer_id", "tenure", "increment"
    )
    assert sorted(loaded_df.collect()) == [
        ("a", 1, 1),
        ("c", 3, 2),
        ("d", 4, 0),
        ("e", 5, 2),
        ("f", None, 1),
    ]
    assert spark.read.parquet(f"{output}/quarantine").select(
        "file_id", "line_no"
    ).collect() == [(1, 2)]
    assert sorted(
        row.file_id for row in spark.read.parquet(f"{output}/loaded_files").collect()
    ) == [1, 2, 3]
    assert (4, 1, "g") in runtime.IncrementalTable(spark, f"{output}/early_lines").read(
        FILE_LINES_SCHEMA
    ).collect()


def test_no_alerts_when_all_customers_have_churned(spark, small_data, tmp_path, output):
    churned_path = append_parquet_file(
        [make_customer("a", churn="Yes")], BILLING_EXPORT_SCHEMA, tmp_path / "customers"
    )
    requests_path = path(small_data, "score_requests")
    model_path = path(small_data, "churn_model")
    risk.stream_alerts(
        spark, requests_path, churned_path, model_path, output
    ).awaitTermination()
    assert risk.read_alerts(spark, output).isEmpty()


def test_stream_fails_to_start_when_model_is_missing(
    spark, small_data, tmp_path, output
):
    with pytest.raises(MissingModelError):
        answers.stream_churn_answers(
            spark,
            path(small_data, "score_requests"),
            str(tmp_path / "no-model"),
            output,
        )
