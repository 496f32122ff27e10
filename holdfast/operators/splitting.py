"""Exact-size train/test splits without a shuffle.

Each customer id is hashed to a value between 0 and 1, and the highest hashes in each stratum form the
test set. Once the cutoffs are known, a row's split depends only on its own id.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.errors import UnusableDataError
from holdfast.functions.expressions import literal
from holdfast.operators.quantiles import QuantileBucket, SortedColumns

SEED = 42
TEST_SHARE = 0.2
SPLITS = TRAIN, TEST = ("train", "test")
IS_TRAIN, IS_TEST = (f"side = '{split}'" for split in SPLITS)

# The maximum number of bits a double can represent exactly.
DRAW_BITS = 53
_CUSTOMER_ID_SQL = "coalesce(customer_id, '')"


def allocate_train_sizes(
    stratum_sizes: Sequence[int], test_share: float = TEST_SHARE
) -> list[int]:
    """Allocate training rows proportionally across strata using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    total = sum(stratum_sizes)
    train_size = total - math.ceil(total * Fraction(str(test_share)))
    quotas = [divmod(size * train_size, total or 1) for size in stratum_sizes]
    unallocated = train_size - sum(base_size for base_size, _ in quotas)
    round_up_indices = sorted(
        range(len(stratum_sizes)), key=lambda index: -quotas[index][1]
    )[:unallocated]
    return [
        base_size + (index in round_up_indices)
        for index, (base_size, _) in enumerate(quotas)
    ]


def with_sides(
    customers: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    stratified: bool = True,
) -> DataFrame:
    """Add a ``side`` column assigning each customer to train or test. Stratifying preserves ``label`` proportions.

    Rows with the same id go to the same split, so sizes are exact as long as ids are unique.
    """
    hash_sql = f"(shiftrightunsigned(xxhash64({seed}L, {_CUSTOMER_ID_SQL}), {64 - DRAW_BITS}) / {2**DRAW_BITS}D)"
    strata = (
        {"retained": "label = 0", "churned": "label = 1"}
        if stratified
        else {"everyone": "true"}
    )
    hashes = customers.selectExpr(
        f"{_CUSTOMER_ID_SQL} AS id",
        *(
            f"IF({predicate}, {hash_sql}, NULL) AS {name}"
            for name, predicate in strata.items()
        ),
    )
    sorted_hashes = SortedColumns(hashes, list(strata))
    train_sizes = allocate_train_sizes(
        [sorted_hashes.count(name) for name in strata], test_share
    )

    train_predicates = ["false"]
    for (name, rank), cutoff in sorted_hashes.locate(
        (name, size - 1) for name, size in zip(strata, train_sizes) if size
    ).items():
        tie_predicate = f"{hash_sql} = {literal(cutoff.low)} AND {_tie_break_sql(hashes, cutoff, rank)}"
        train_predicates.append(
            f"({strata[name]} AND ({hash_sql} < {literal(cutoff.low)} OR {tie_predicate}))"
        )
    return customers.withColumn(
        "side", expr(f"IF({' OR '.join(train_predicates)}, '{TRAIN}', '{TEST}')")
    )


def _tie_break_sql(hashes: DataFrame, cutoff: QuantileBucket, rank: int) -> str:
    """Build a predicate that resolves hash collisions at the cutoff by assigning the lowest ids to train."""
    tied_train_count = rank - cutoff.below + 1
    if tied_train_count == cutoff.size:
        return "true"
    last_train_row = (
        hashes.filter(f"{cutoff.column} = {literal(cutoff.low)}")
        .orderBy("id")
        .offset(tied_train_count - 1)
        .first()
    )
    return f"{_CUSTOMER_ID_SQL} <= {literal(last_train_row.id)}"


def side_summary(splits: DataFrame) -> DataFrame:
    """Return the customer count, churner count and churn rate of each split."""
    structs_sql = ", ".join(
        f"""struct('{split}' AS side, count_if(side = '{split}') AS customers,
                   count_if(side = '{split}' AND label = 1) AS churners)"""
        for split in SPLITS
    )
    counts = splits.selectExpr(f"array({structs_sql}) AS sides").selectExpr(
        "inline(sides)"
    )
    return counts.withColumn("churn_rate", expr("try_divide(churners, customers)"))


def validate_split(customers: DataFrame, splits: DataFrame) -> None:
    """Raise unless every customer is in exactly one split and the splits contain no other ids."""
    assignments = customers.selectExpr("customer_id", "'source' AS side").union(
        splits.select("customer_id", "side")
    )
    membership = assignments.groupBy("customer_id").agg(
        *(expr(f"any(side = '{name}') AS in_{name}") for name in ("source", *SPLITS))
    )
    invalid_count = membership.filter("NOT in_source OR in_train = in_test").count()
    if invalid_count:
        raise UnusableDataError(
            f"{invalid_count} customers are on both sides, on neither, or not in the source"
        )
