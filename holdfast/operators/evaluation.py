"""Model evaluation metrics, computed for any number of runs, models or slices at once.

Classification operators expect ``label`` and ``probability`` columns; regression operators expect
``actual`` and ``predicted``. ``keys`` lists the columns to group by.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    min_by,
    row_number,
    struct,
)

from holdfast.functions.expressions import literal, sql_literals, lookup
from holdfast.functions.numbers import finite_or_null, safe_divide
from holdfast.functions.risk import DECISION_THRESHOLD, RISK_LEVELS, risk_level
from holdfast.operators.profiling import SKETCH_ACCURACY
from holdfast.operators.ranking import with_range_slices
from holdfast.schema import MODEL_NAMES

CONFUSION = ("tn", "fp", "fn", "tp")
CONFUSION_MATRIX = "array(array(tn, fp), array(fn, tp))"
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
THRESHOLD_PERCENTS = range(5, 100, 5)
AUC_SKETCH_POINTS = 1000

_IS_PREDICTED_POSITIVE = f"probability > {literal(DECISION_THRESHOLD)}"


def filter_valid_scores(holdout: DataFrame) -> DataFrame:
    """Keep holdout rows with a binary outcome and a probability in [0, 1], renaming ``churned`` to ``label``."""
    return holdout.filter(
        "churned IN (0, 1) AND probability BETWEEN 0 AND 1"
    ).withColumnRenamed("churned", "label")


def filter_valid_estimates(holdout: DataFrame) -> DataFrame:
    """Keep holdout rows where both ``actual`` and ``predicted`` are finite."""
    return holdout.filter(
        finite_or_null("actual").isNotNull() & finite_or_null("predicted").isNotNull()
    )


def confusion_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each group."""
    return _with_classification_metrics(
        scores.groupBy(*keys).agg(*_confusion_counts("label", "1 - label"))
    )


def classification_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`confusion_metrics` plus class counts and the exact ``roc_auc``, with half credit for ties.

    Scores are shuffled once, by range slice. Positive-negative pairs are counted within each slice,
    and cross-slice pairs are derived from the slice totals. A slice holding a single score also
    needs only its totals, so its rows can be salted across all tasks. No task processes a whole group.
    """
    is_tie = "slice_no % 2 = 1"
    sliced = with_range_slices(
        scores.select(*keys, "label", "probability"), "probability"
    )
    partition_cols = [*keys, "slice_no", "salt"]
    salted = sliced.selectExpr(
        "*", f"IF({is_tie}, spark_partition_id(), 0) AS salt"
    ).repartition(*partition_cols)
    by_score = salted.groupBy(*partition_cols, "probability").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    # A pair counts as 2 points if the positive scores higher and 1 if tied. Decimals keep the sum exact.
    points_sql = "CAST(positives AS decimal(19, 0)) * (2 * lower_negatives + {tied})"
    by_slice = (
        by_score.withColumn(
            "lower_negatives", _preceding_negative_count(partition_cols, "probability")
        )
        .groupBy(*keys, "slice_no")
        .agg(
            *_confusion_counts("positives", "negatives"),
            expr(f"sum({points_sql.format(tied='negatives')}) AS points"),
        )
        .selectExpr("*", "fn + tp AS positives", "tn + fp AS negatives")
        .withColumn(
            "points",
            expr(
                f"IF({is_tie}, CAST(positives AS decimal(19, 0)) * negatives, points)"
            ),
        )
    )
    totals = (
        by_slice.withColumn(
            "lower_negatives", _preceding_negative_count(keys, "slice_no")
        )
        .groupBy(*keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in (*CONFUSION, "positives", "negatives")
            ),
            expr(f"sum(points + {points_sql.format(tied=0)}) AS points"),
        )
    )
    roc_auc = expr("try_divide(double(points), 2D * positives * negatives)")
    return (
        _with_classification_metrics(totals)
        .withColumn("roc_auc", roc_auc)
        .drop("points")
    )


def approximate_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ``roc_auc`` to within 0.0012, in one scan without shuffling the scores.

    Each class is approximated by 1,000 evenly spaced quantiles. The error in its CDF is at most half
    a quantile step plus the sketch error, regardless of ties or skew in the scores.
    """
    fractions = f"array({sql_literals((step + 0.5) / AUC_SKETCH_POINTS for step in range(AUC_SKETCH_POINTS))})"
    class_quantiles = scores.groupBy(*keys, "label").agg(
        expr("count(*) AS class_size"),
        expr(
            f"percentile_approx(probability, {fractions}, {SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    cumulative_negatives = F.sum(1 - col("label")).over(
        Window.partitionBy(*keys).orderBy("probability")
    )
    tied_negatives = F.sum(1 - col("label")).over(
        Window.partitionBy(*keys).orderBy("probability").rangeBetween(0, 0)
    )
    return (
        class_quantiles.selectExpr(
            *keys, "label", "class_size", "explode(quantiles) AS probability"
        )
        .withColumn(
            "pairs_won", col("label") * (cumulative_negatives - tied_negatives / 2)
        )
        .groupBy(*keys)
        .agg(
            expr("max(label * class_size) AS positives"),
            expr("max((1 - label) * class_size) AS negatives"),
            expr("try_divide(sum(pairs_won), sum(label) * sum(1 - label)) AS roc_auc"),
        )
    )


def model_tiebreaker() -> Column:
    """Return a sort key that breaks ties between models: ``MODEL_NAMES`` order first, then others by name."""
    priority = lookup(
        "model_name",
        {name: index for index, name in enumerate(MODEL_NAMES)},
        len(MODEL_NAMES),
    )
    return struct(priority, "model_name")


def rank_models(report: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Add a 1-based ``rank`` of the models in each group, by descending ``metric``."""
    rank_window = Window.partitionBy(*keys).orderBy(desc(metric), model_tiebreaker())
    return report.withColumn("rank", row_number().over(rank_window))


def comparison_table(report: DataFrame, metric: str) -> DataFrame:
    """Rank models with the same test set size and flag the top-ranked one as ``is_best``."""
    with_test_rows = report.withColumn("test_rows", expr("positives + negatives"))
    return rank_models(with_test_rows, ["test_rows"], metric).selectExpr(
        "model_name",
        "test_rows",
        *CONFUSION,
        *METRICS,
        f"{CONFUSION_MATRIX} AS confusion_matrix",
        "rank",
        "rank = 1 AS is_best",
    )


def select_best_models(
    report: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the best ``model_name`` and its ``score`` per group and metric, ignoring null scores."""
    unpivoted = report.unpivot(
        [*keys, "model_name"], list(metrics), "metric", "score"
    ).filter("score IS NOT NULL")
    return unpivoted.groupBy(*keys, "metric").agg(
        min_by("model_name", struct(-col("score"), model_tiebreaker())).alias(
            "model_name"
        ),
        F.max("score").alias("score"),
    )


def threshold_sweep(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute TP, FP and FN counts, precision and recall at each threshold from 5% to 95%."""
    cases = " ".join(
        f"WHEN probability > {literal(pct / 100)} THEN {pct}"
        for pct in reversed(THRESHOLD_PERCENTS)
    )
    bucket_counts = scores.groupBy(
        *keys, expr(f"CASE {cases} ELSE 0 END AS highest_exceeded")
    ).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    return (
        bucket_counts.withColumn(
            "threshold_pct", expr(f"explode(array({sql_literals(THRESHOLD_PERCENTS)}))")
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            *_confusion_counts(
                "positives", "negatives", flagged="highest_exceeded >= threshold_pct"
            )
        )
        .transform(_with_classification_metrics)
        .select(*keys, "threshold_pct", "tp", "fp", "fn", "precision", "recall")
    )


def outcomes_by_risk_level(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the observed churn rate and mean predicted probability per risk level, including empty levels."""
    level_structs = ", ".join(
        f"""struct('{level}' AS risk_level,
                   count_if(level = '{level}') AS customers,
                   count_if(level = '{level}' AND label = 1) AS churners,
                   avg(IF(level = '{level}', label, NULL)) AS churn_rate,
                   avg(IF(level = '{level}', probability, NULL)) AS mean_probability)"""
        for level in RISK_LEVELS
    )
    grouped = (
        scores.withColumn("level", risk_level())
        .groupBy(*keys)
        .agg(expr(f"array({level_structs}) AS levels"))
    )
    return grouped.selectExpr(*keys, "inline(levels)")


def regression_errors(estimates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute bias, MAE, RMSE and R-squared for each group; ``r2`` is null if ``actual`` is constant."""
    return (
        estimates.withColumn("error", expr("predicted - actual"))
        .groupBy(*keys)
        .agg(
            expr("count(*) AS customers"),
            expr("avg(error) AS bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr(
                "IF(min(actual) < max(actual), 1 - try_divide(avg(error * error), var_pop(actual)), NULL) AS r2"
            ),
        )
    )


def regression_report(estimates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each group.

    For a multi-row group with constant ``actual``, ``r2`` is 1 if every prediction is exact and 0 otherwise.
    """
    r2 = "IF(customers > 1, coalesce(r2, double(mae = 0)), NULL) AS r2"
    return regression_errors(estimates, keys).selectExpr(
        *keys, "customers", "mae", "rmse", r2
    )


def explode_slices(df: DataFrame, group: Column) -> DataFrame:
    """Emit each row twice, with ``slice`` set to ``all`` and to the row's ``group`` value."""
    return df.withColumn("slice", explode(array(lit("all"), group)))


def _confusion_counts(
    positives: str, negatives: str, flagged: str = _IS_PREDICTED_POSITIVE
) -> list[Column]:
    return [
        expr(f"sum(IF({flagged}, 0, {negatives})) AS tn"),
        expr(f"sum(IF({flagged}, {negatives}, 0)) AS fp"),
        expr(f"sum(IF({flagged}, 0, {positives})) AS fn"),
        expr(f"sum(IF({flagged}, {positives}, 0)) AS tp"),
    ]


def _with_classification_metrics(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "accuracy": safe_divide("tp + tn", "tn + fp + fn + tp"),
            "precision": safe_divide("tp", "tp + fp"),
            "recall": safe_divide("tp", "tp + fn"),
            "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
        }
    )


def _preceding_negative_count(keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("negatives").over(window) - col("negatives")
