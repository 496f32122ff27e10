"""Read and write the JSON summary report stored alongside a job's output tables."""

import logging
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, output: str, **metrics: Any) -> None:
    """Log the metrics and write them, with a creation timestamp, to ``report.json`` in ``output``."""
    for name, value in metrics.items():
        log.info("%s: %s", name, value)
    files.write_json(
        spark,
        f"{output}/report.json",
        {"created_at": datetime.now(UTC).isoformat(), **metrics},
    )


def read_report(spark: SparkSession, output: str) -> dict[str, Any]:
    """Read the job report from the ``output`` directory."""
    return files.read_json(spark, f"{output}/report.json")


def collect_report_rows(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary with a fixed row count as a list of dicts for :func:`write_report`."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]
