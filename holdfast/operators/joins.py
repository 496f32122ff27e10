"""Join helpers that check table size before broadcasting and handle skewed join keys."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr

from holdfast.session import materialize

# Session config key for the maximum estimated size of a broadcast table, and its default.
BROADCAST_CONFIG_KEY = "spark.holdfast.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of numeric and string columns to check whether it is small enough to broadcast."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_BYTES))
    )
    string_bytes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join(
        [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L", *string_bytes]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    # A streaming DataFrame cannot be scanned for hot keys, but its micro-batches are bounded in size.
    return (
        df.join(lookup_df, key, how)
        if df.isStreaming
        else _salted_join(df, lookup_df, key, how)
    )


def prepare_lookup_join(
    lookup_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable inner :func:`lookup_join` against ``lookup_df``, whose size is checked only once.

    If the lookup table is too large to broadcast, small inputs are broadcast instead to avoid shuffling it.
    """
    can_broadcast_lookup = fits_broadcast(lookup_df)

    def join(df: DataFrame) -> DataFrame:
        if can_broadcast_lookup:
            return df.join(broadcast(lookup_df), key)
        return (
            broadcast(df).join(lookup_df, key)
            if fits_broadcast(df)
            else _salted_join(df, lookup_df, key, "inner")
        )

    return join


def _salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys than
    partitions and they can be broadcast. The salt is a row hash, so it is deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_size = df.count() // num_partitions + 1
    salt_counts = df.groupBy(col(key).alias("hot_key")).agg(
        ceil(count("*") / partition_size).alias("salts")
    )
    hot_keys = broadcast(materialize(salt_counts.filter("salts > 1"), "hot-keys"))

    def with_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined = input_df.join(hot_keys, expr(f"{key} <=> hot_key"), "left")
        return joined.selectExpr(*input_df.columns, f"{salt_sql} AS salt")

    salted = with_salt(
        df, f"pmod(xxhash64({', '.join(df.columns)}), coalesce(salts, 1))"
    )
    replicated_lookup = with_salt(
        lookup_df, "explode(sequence(0L, coalesce(salts, 1) - 1))"
    )
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def prune_to_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter ``df`` with a broadcast semi join on ``keys``, or return it unchanged if ``keys`` is too large."""
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )
