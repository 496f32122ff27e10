"""Jobs that compute customer lifetime value (LTV)."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.customer_files import CustomerFiles
from holdfast.operators.lifetime_value import (
    LTV_COLUMNS,
    LTV_INPUT_COLUMNS,
    approximate_segment_cuts,
    file_lifetime_values,
    segment_cuts,
    segment_summary,
    value_histogram,
    with_lifetime_value,
    with_segments,
)
from holdfast.session import run_concurrently
from holdfast.sources.reports import collect_report_rows, write_report
from holdfast.sources.tables import read_customers, require_numeric_columns, save_table
from holdfast.sources.text_lines import SourceFormat, read_lines


def value_customers(
    spark: SparkSession,
    customers: str,
    output: str,
    approximate: bool = False,
    amount: str = "total_ltv",
) -> DataFrame:
    """Compute each customer's historical, predicted and total lifetime value, and assign an LTV segment.

    Customers are segmented by ``amount``, which can be any numeric input or LTV column. ``approximate`` estimates
    the cutoffs with a single-pass quantile sketch. Only id, tenure and monthly charges are required. Writes
    ``customers`` and ``histogram``; ``report.json`` contains the LTV averages and a summary of each segment.
    """
    customers_with_ltv = with_lifetime_value(
        read_customers(spark, customers, LTV_INPUT_COLUMNS, [amount])
    )
    require_numeric_columns(customers_with_ltv, amount)
    amount_expr = finite_or_null(f"double(`{amount}`)")
    customers_with_ltv = customers_with_ltv.withColumn("chosen_amount", amount_expr)
    cutoffs = (approximate_segment_cuts if approximate else segment_cuts)(
        customers_with_ltv, "chosen_amount"
    )
    columns = (
        "historical_ltv",
        "expected_total_tenure",
        "remaining_tenure",
        "predicted_ltv",
        "total_ltv",
    )
    columns += () if amount in columns else (f"`{amount}`",)
    segmented = with_segments(customers_with_ltv, cutoffs, "chosen_amount").select(
        "customer_id", *columns, "ltv_segment"
    )
    stored = save_table(segmented, f"{output}/customers")
    amounts = stored.select(amount_expr.alias("total_ltv"))
    (averages,), segments, _ = run_concurrently(
        spark,
        lambda: collect_report_rows(
            stored.selectExpr(*(f"avg({name}) AS {name}" for name in LTV_COLUMNS))
        ),
        lambda: collect_report_rows(
            segment_summary(customers_with_ltv, cutoffs, "chosen_amount")
        ),
        lambda: save_table(value_histogram(amounts, cutoffs), f"{output}/histogram"),
    )
    write_report(
        spark, output, averages=averages, segmented_on=amount, segments=segments
    )
    return stored


def value_files(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: SourceFormat = "csv",
    loose_headers: bool = False,
) -> DataFrame:
    """Compute lifetime value directly from CSV files, including files without a contract column.

    Writes ``values``.
    """
    records = CustomerFiles(
        read_lines(spark, source, source_format), loose_headers
    ).records()
    return save_table(file_lifetime_values(records), f"{output}/values")
