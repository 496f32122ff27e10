"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
)

from holdfast.llm.frames import (
    MaterializedTable,
    join_as_struct,
    unique_column_name,
    materialize,
)
from holdfast.operators.ranking import with_global_row_number

# Weights keyed by source name, or a sequence of weights assigned to sources round-robin.
Weights = Mapping[str | None, float] | Sequence[float]
# Maximum sampling attempts per source, and the relative deviation from its target above which it is resampled.
DRAWS, TOLERANCE = 16, 0.03


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A document's ``size`` is its token count, split on ASCII whitespace (0 for null). A total of
    ``budget`` times the corpus size is allocated to sources by weight. Each ``target`` is capped at
    ``max_rate`` times its ``source_size``, and the excess is redistributed to the other sources.
    ``copies`` is the integer part of target / source size, plus one with probability equal to the
    fractional part.

    Null is treated as a regular source. A sequence of weights is assigned round-robin to sources in
    code point order, nulls last; sources missing from a mapping get zero weight. Sources with no
    tokens are excluded. Sampling hashes ``seed``, ID and text, so it is deterministic across reruns
    and duplicate rows. Only small sources can deviate much from their target: they are resampled a
    few times and use the first draw within tolerance, or else the closest one.
    """
    joined, plan_col = join_as_struct(
        docs,
        _build_source_plans(docs, weights, budget, max_rate, seed),
        source=col("source"),
    )
    plan = col(plan_col)
    new_columns = {
        "size": _token_count(),
        "source_size": plan["source_size"],
        "target": plan["target"],
    }
    return joined.withColumns(
        {
            **new_columns,
            "copies": _sample_copy_count(
                _document_hash(seed), plan["rate"], plan["draw_no"]
            ),
        }
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Emit one row per document copy planned by :func:`plan_mix`, with a zero-based ``copy_no``."""
    joined, plan_col = join_as_struct(
        docs,
        _build_source_plans(docs, weights, budget, max_rate, seed),
        source=col("source"),
    )
    position_col = unique_column_name(joined, "position")
    dummy_col = unique_column_name(joined, "filler")
    copies = _sample_copy_count(
        _document_hash(seed), col(plan_col)["rate"], col(plan_col)["draw_no"]
    ).cast("int")
    exploded = joined.select(
        "*", posexplode(array_repeat(lit(True), copies)).alias(position_col, dummy_col)
    )
    return exploded.withColumn("copy_no", col(position_col)).drop(
        plan_col, position_col, dummy_col
    )


def _token_count() -> Column:
    return regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def _document_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _sample_copy_count(document_hash: Column, rate: Column, draw_no: Column) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(document_hash, draw_no.cast("long")), 11) / 2.0**53
    )
    return floor(rate) + (uniform < rate % 1).cast("long")


def _build_source_plans(
    docs: DataFrame, weights: Weights, budget: float, max_rate: float, seed: int
) -> MaterializedTable:
    """Return each source's size, target, sampling rate and selected draw number."""
    doc_sizes = materialize(
        docs.select(
            "source", _token_count().alias("size"), _document_hash(seed).alias("hash")
        ),
        "document-sizes",
    ).rows
    joined, rates_col = join_as_struct(
        doc_sizes,
        _compute_sampling_rates(doc_sizes, weights, budget, max_rate),
        source=col("source"),
    )
    rate = col(rates_col)["rate"]
    target = col(rates_col)["target"]
    sampled_tokens = array(
        [
            F.sum(col("size") * _sample_copy_count(col("hash"), rate, lit(i)))
            for i in range(DRAWS)
        ]
    )
    deviations = transform(
        "taken", lambda n_tokens: greatest(F.abs(n_tokens - target), TOLERANCE * target)
    )
    draw_no = array_position(deviations, array_min(deviations)) - 1
    return materialize(
        joined.groupBy(rates_col)
        .agg(sampled_tokens.alias("taken"))
        .select(f"{rates_col}.*", draw_no.alias("draw_no")),
        "sources",
    )


def _compute_sampling_rates(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_rate: float
) -> MaterializedTable:
    """Compute each source's target and rate. Source cardinality is unbounded, so the driver collects only totals."""
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    ).rows
    sources = _with_source_weights(source_sizes, weights).withColumn(
        "ceiling", col("source_size") * float(max_rate)
    )
    target = least("ceiling", col("weight") * _tokens_per_weight(sources, budget))
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return materialize(
        sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        ),
        "source-rates",
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_global_row_number(
        sources, "turn", col("source").asc_nulls_last(), start=0
    )
    return ranked.withColumn(
        "weight", lit(list(map(float, weights)))[col("turn") % len(weights)]
    )


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute tokens per unit of weight by water-filling: raise the level until uncapped sources absorb the excess."""
    level = 0.0
    while True:
        is_capped = col("ceiling") <= col("weight") * level
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("ceiling"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_tokens - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level
