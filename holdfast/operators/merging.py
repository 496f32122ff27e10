"""Deduplication and upserts that keep the latest version of each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Updates are ordered by export time, with the update ID as tiebreaker. Arrival order is ignored.
UPDATE_ORDER = ("exported_at", "update_id")


def get_latest_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_cols``.

    Partial aggregation runs before the shuffle, so even a skewed key shuffles only one row per task.
    """
    latest_row = expr(
        f"max_by(struct({', '.join(df.columns)}), struct({', '.join(version_cols)}))"
    )
    columns = (name if name == key else f"newest.{name}" for name in df.columns)
    return df.groupBy(key).agg(latest_row.alias("newest")).select(*columns)


def upsert_changes(
    stored: DataFrame, changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``: insert new keys and update existing rows unless the change is older.

    Both inputs must have one row per key. A stored row with a null version is treated as older than any change.
    """
    stored_version, change_version = (
        f"struct({', '.join(f'{alias}.{name}' for name in version_cols)})"
        for alias in ("stored", "change")
    )
    flagged_changes = changes.withColumn("is_change", lit(True)).alias("change")
    joined = stored.alias("stored").join(
        flagged_changes, expr(f"stored.{key} = change.{key}"), "full"
    )
    compared = joined.withColumn(
        "change_wins", expr(f"is_change AND {change_version} >= {stored_version}")
    )
    return compared.selectExpr(
        *(
            f"IF(change_wins, change.{name}, stored.{name}) AS {name}"
            for name in stored.columns
        )
    )
