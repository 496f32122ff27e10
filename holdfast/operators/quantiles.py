"""Exact order statistics without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one task. This module instead counts
values in logarithmic buckets, then rescans to split only the buckets containing a requested rank,
until each holds a single distinct value. Only bucket statistics are shuffled, and ties add no cost.
Amounts in cents take two scans; a trillion distinct values take about four.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import literal, literal_at_index

# Doubles span fewer than 1,500 powers of e on each side of zero, which bounds the first scan's bucket count.
BUCKETS_PER_LOG_UNIT = 64
# Bucket budget for each subsequent scan, shared among the unresolved ranks.
CELLS_PER_SCAN = 32768


@dataclass(frozen=True)
class QuantileBucket:
    """A bucket of ``size`` column values in [``low``, ``high``], preceded by ``below`` smaller values."""

    column: str
    low: float
    high: float
    below: int
    size: int


class SortedColumns:
    """Looks up values by rank in numeric columns. Nulls are ignored; the columns must not contain NaN."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._df = df
        stats = _collect_cell_stats(
            self._values(columns),
            "signum(value)",
            f"floor(ln(abs(value)) * {BUCKETS_PER_LOG_UNIT})",
        )
        self._cells = {
            column: _build_sorted_cells(column, stats[index], 0)
            for index, column in enumerate(columns)
        }

    def count(self, column: str) -> int:
        """Return the number of non-null values in a column."""
        return sum(bucket.size for bucket in self._cells[column])

    def extremes(self, column: str) -> tuple[float, float]:
        """Return the minimum and maximum of a column, which must have at least one non-null value."""
        return self._cells[column][0].low, self._cells[column][-1].high

    def locate(
        self, ranks: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], QuantileBucket]:
        """Return the bucket of equal values that contains each (column, 0-based rank) pair."""
        by_rank = {
            (column, rank): _find_cell_by_rank(self._cells[column], rank)
            for column, rank in ranks
        }
        while unresolved := list(
            dict.fromkeys(
                bucket for bucket in by_rank.values() if bucket.low < bucket.high
            )
        ):
            splits = self._split(unresolved)
            by_rank = {
                (column, rank): _find_cell_by_rank(splits.get(bucket, [bucket]), rank)
                for (column, rank), bucket in by_rank.items()
            }
        return by_rank

    def quantiles(self, fractions: Sequence[float]) -> dict[str, list[float | None]]:
        """Return linearly interpolated quantiles for each column; the quantiles of an all-null column are None."""
        positions = {
            column: [
                Fraction(str(fraction)) * (self.count(column) - 1)
                for fraction in fractions
            ]
            for column, buckets in self._cells.items()
            if buckets
        }
        by_rank = self.locate(
            (column, round_fn(position))
            for column in positions
            for position in positions[column]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(column: str, position: Fraction) -> float:
            lower = by_rank[column, math.floor(position)].low
            upper = by_rank[column, math.ceil(position)].low
            return (
                lower
                if lower == upper
                else lower + (upper - lower) * float(position % 1)
            )

        defaults = {column: [None] * len(fractions) for column in self._cells}
        return defaults | {
            column: [interpolate(column, pos) for pos in positions[column]]
            for column in positions
        }

    def _values(self, expressions: Iterable[str]) -> DataFrame:
        """Unpivot the expressions into one row per non-null value, with the expression index as ``series``."""
        values_sql = ", ".join(f"double({expression})" for expression in expressions)
        return self._df.selectExpr(
            f"posexplode(array({values_sql})) AS (series, value)"
        ).filter("value IS NOT NULL")

    def _split(
        self, buckets: Sequence[QuantileBucket]
    ) -> dict[QuantileBucket, list[QuantileBucket]]:
        """Split each bucket into equal-width sub-buckets.

        A bucket's minimum and maximum always fall in different sub-buckets, so repeated splitting terminates.
        """
        values = self._values(
            f"IF({bucket.column} >= {literal(bucket.low)} AND {bucket.column} <= {literal(bucket.high)}, {bucket.column}, NULL)"
            for bucket in buckets
        ).withColumns(
            {
                "low": literal_at_index(
                    "series", [bucket.low for bucket in buckets], "double"
                ),
                "width": literal_at_index(
                    "series", [bucket.high - bucket.low for bucket in buckets], "double"
                ),
            }
        )
        stats = _collect_cell_stats(
            values,
            f"floor((value - low) / width * {max(CELLS_PER_SCAN // len(buckets), 2)})",
        )
        return {
            bucket: _build_sorted_cells(bucket.column, stats[index], bucket.below)
            for index, bucket in enumerate(buckets)
        }


def _collect_cell_stats(values: DataFrame, *bucket_exprs: str) -> dict[int, list[list]]:
    """Collect the minimum, maximum and count of each non-empty bucket, keyed by series."""
    buckets = values.groupBy("series", *map(expr, bucket_exprs)).agg(
        expr("struct(min(value), max(value), count(*)) cell")
    )
    stats_by_series = defaultdict(list)
    for series, *stats in buckets.select("series", "cell.*").collect():
        stats_by_series[series].append(stats)
    return stats_by_series


def _build_sorted_cells(
    column: str, stats: Iterable[list], rank_offset: int
) -> list[QuantileBucket]:
    buckets = []
    for low, high, size in sorted(stats):
        buckets.append(QuantileBucket(column, low, high, rank_offset, size))
        rank_offset += size
    return buckets


def _find_cell_by_rank(buckets: Sequence[QuantileBucket], rank: int) -> QuantileBucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.below) - 1]


def exact_quantiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> list[float | None]:
    """Return exact, linearly interpolated quantiles of a single column."""
    return SortedColumns(df, [column]).quantiles(fractions)[column]
