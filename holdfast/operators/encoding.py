"""Category vocabularies, and the one-hot and label encodings built on them.

Categorical columns may contain free text, so a vocabulary is a DataFrame of unbounded size.
Low-cardinality columns are encoded with an inline expression, and high-cardinality columns with a join.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from holdfast.functions.expressions import array_literal, lookup
from holdfast.operators.features import TENURE_GROUPS
from holdfast.operators.joins import lookup_join
from holdfast.operators.profiling import (
    unpivot_columns,
    restore_column_names,
    value_counts,
)
from holdfast.operators.ranking import with_global_row_number
from holdfast.schema import CATEGORICAL_FEATURES, TEXT_ATTRIBUTES
from holdfast.session import collect_at_most, create_literal_df

VOCABULARY_SCHEMA = "column_name string, value string, position int, customers bigint"
MAX_INLINE_VALUES = 1000
# Placeholder for nulls, so that label encoding assigns them their own code.
MISSING_LABEL = "nan"


class Vocabulary:
    """The known values of each categorical column, indexed from 0 within the column.

    ``inline`` holds the values of low-cardinality columns. High-cardinality values stay in the DataFrame.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        entries = collect_at_most(table, MAX_INLINE_VALUES)
        if entries is None:
            self.sizes = Counter(dict(table.groupBy("column_name").count().collect()))
            low_cardinality_cols = [
                column
                for column in CATEGORICAL_FEATURES
                if self.sizes[column] <= MAX_INLINE_VALUES
            ]
            entries = table.filter(
                col("column_name").isin(low_cardinality_cols)
            ).collect()
        else:
            self.sizes = Counter(entry.column_name for entry in entries)
            low_cardinality_cols = CATEGORICAL_FEATURES
        entries.sort(key=lambda entry: entry.position)
        self.inline = {
            column: [entry.value for entry in entries if entry.column_name == column]
            for column in low_cardinality_cols
        }

    @classmethod
    def fit(cls, features: DataFrame) -> "Vocabulary":
        """Fit a one-hot vocabulary: observed values in code point order, and all tenure groups in their defined order."""
        counts_df = value_counts(features, CATEGORICAL_FEATURES).filter(
            "value IS NOT NULL"
        )
        return cls(_index_category_values(counts_df, fixed_tenure_groups=True))

    @property
    def width(self) -> int:
        """The number of dummy variables after dropping the first value of each column."""
        return sum(size - 1 for size in self.sizes.values())

    @property
    def first_dummies(self) -> dict[str, int]:
        """The starting offset of each categorical column in the one-hot vector."""
        return dict(
            zip(
                CATEGORICAL_FEATURES,
                accumulate(
                    (max(self.sizes[name] - 1, 0) for name in CATEGORICAL_FEATURES),
                    initial=0,
                ),
            )
        )

    def with_positions(
        self, features: DataFrame, columns: Iterable[str] = CATEGORICAL_FEATURES
    ) -> DataFrame:
        """Add each column's vocabulary index as ``<column>_position``, using -1 for null or unseen values."""
        position_exprs = {}
        for column in columns:
            position_col = f"{column}_position"
            if column in self.inline:
                values_sql = array_literal(self.inline[column], "string")
                position_exprs[position_col] = expr(
                    f"int(coalesce(array_position({values_sql}, {column}), 0)) - 1"
                )
            else:
                lookup_df = self.table.filter(col("column_name") == column)
                lookup_df = lookup_df.selectExpr(
                    f"value AS {column}", f"position AS {position_col}"
                )
                features = lookup_join(features, lookup_df, column, "left")
                position_exprs[position_col] = expr(f"coalesce({position_col}, -1)")
        return features.withColumns(position_exprs)


def _index_category_values(
    counts_df: DataFrame, fixed_tenure_groups: bool
) -> DataFrame:
    """Index each column's values in code point order, on the driver for small inputs and on the cluster otherwise."""
    spark = counts_df.sparkSession
    entries = collect_at_most(counts_df, MAX_INLINE_VALUES)
    if entries is not None:
        return create_literal_df(
            spark,
            list(_iter_indexed_entries(entries, fixed_tenure_groups)),
            VOCABULARY_SCHEMA,
        ).coalesce(1)
    ranked_df = with_global_row_number(counts_df, "number", "column_name", "value")
    offsets = dict(ranked_df.groupBy("column_name").min("number").collect())
    position = (
        (col("number") - lookup("column_name", offsets)).cast("int").alias("position")
    )
    text_values_df = ranked_df.filter("column_name != 'tenure_group'").select(
        "column_name", "value", position, "customers"
    )
    tenure_entries = ranked_df.filter("column_name = 'tenure_group'").collect()
    return text_values_df.union(
        create_literal_df(
            spark,
            list(_iter_indexed_entries(tenure_entries, fixed_tenure_groups)),
            VOCABULARY_SCHEMA,
        )
    )


def _iter_indexed_entries(
    entries: list[Row], fixed_tenure_groups: bool
) -> Iterator[tuple]:
    for column in CATEGORICAL_FEATURES:
        customer_counts = {
            entry.value: entry.customers
            for entry in entries
            if entry.column_name == column
        }
        values = (
            TENURE_GROUPS
            if fixed_tenure_groups and column == "tenure_group"
            else sorted(customer_counts)
        )
        for position, value in enumerate(values):
            yield column, value, position, customer_counts.get(value, 0)


def with_dummy_names(vocabulary: DataFrame) -> DataFrame:
    """Add ``dummy_name``, which is null for the first value of each column (the reference level)."""
    return vocabulary.withColumn(
        "dummy_name", expr("IF(position > 0, concat(column_name, '_', value), NULL)")
    )


def one_hot_encode(features: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a sparse one-hot encoding: the vector size in ``width`` and the ascending active indices in ``ones``."""
    offsets = vocabulary.first_dummies.items()
    indices_sql = ", ".join(
        f"IF({name}_position > 0, {name}_position + {offset - 1}, -1)"
        for name, offset in offsets
    )
    return vocabulary.with_positions(features).selectExpr(
        *features.columns,
        f"{vocabulary.width} AS width",
        f"array_remove(array({indices_sql}), -1) AS ones",
    )


def label_encode(features: DataFrame) -> DataFrame:
    """Replace each categorical value with its index among the sorted distinct values of its column."""
    filled_df = features.fillna(MISSING_LABEL, CATEGORICAL_FEATURES)
    vocabulary = Vocabulary(
        _index_category_values(
            value_counts(filled_df, CATEGORICAL_FEATURES), fixed_tenure_groups=False
        )
    )
    return vocabulary.with_positions(filled_df).selectExpr(
        *(
            f"{name}_position AS {name}" if name in CATEGORICAL_FEATURES else name
            for name in features.columns
        )
    )


def unseen_values(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Report request counts and first-seen times for unseen values, which a model silently treats as the reference level.

    Duplicate deliveries are counted once. Only the unseen values are shuffled.
    """
    max_tenure = max(TENURE_GROUPS.values())
    unseen_exprs = [
        f"IF({name}_position < 0, {name}, NULL)" for name in TEXT_ATTRIBUTES
    ]
    unseen_exprs.append(f"IF(tenure > {max_tenure}, 'over {max_tenure}', NULL)")
    unpivoted_df = unpivot_columns(
        vocabulary.with_positions(requests, TEXT_ATTRIBUTES),
        unseen_exprs,
        "request_id",
        "received_at",
    )
    counts_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .distinct()
        .groupBy("column_no", "value")
        .agg(count("*").alias("requests"), F.min("received_at").alias("first_seen"))
    )
    return restore_column_names(counts_df, CATEGORICAL_FEATURES)
