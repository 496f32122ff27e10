"""Test joining results back to documents, both below and above the broadcast threshold."""

import pytest
from pyspark.sql.functions import col

from holdfast.llm.frames import join_as_struct, materialize
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_templates import drop_template_lines
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.operators.joins import BROADCAST_CONFIG_KEY
from holdfast.session import default_settings, create_literal_df
from tests.llm.corpus import make_documents, make_text

# Lower the AQE thresholds so that a key with a few hundred rows counts as skewed.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("spare_bytes", "join"), [(0, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_join_strategy_follows_measured_size_and_is_null_safe(spark, spare_bytes, join):
    lookup = materialize(
        create_literal_df(
            spark, [(1, "one"), (None, "none")], "doc_id long, verdict string"
        ),
        "outcome",
    )
    docs = make_documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    with default_settings(
        spark, {BROADCAST_CONFIG_KEY: str(lookup.size + spare_bytes)}
    ):
        joined_df, struct_col = join_as_struct(docs, lookup, doc_id=col("doc_id"))
    verdicts_df = joined_df.select("text", f"{struct_col}.verdict")
    assert sorted(verdicts_df.collect()) == [("a", "one"), ("b", None), ("c", "none")]
    assert join in get_final_plan(verdicts_df)


@pytest.mark.parametrize(
    ("operator", "rows"),
    [(drop_template_lines, 600), (scan_licenses, 600), (drop_near_duplicates, 401)],
)
def test_heavily_duplicated_text_uses_skew_join(spark, as_at_scale, operator, rows):
    texts = [
        f"{make_text(doc_id if doc_id % 3 else 0, 12)}\nAll rights reserved"
        for doc_id in range(600)
    ]
    docs = make_documents(
        spark,
        [(doc_id, text, make_text(-doc_id, 60)) for doc_id, text in enumerate(texts)],
        partitions=8,
    )
    with default_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        result_df = operator(docs)
        assert len(result_df.collect()) == rows
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        result_df
    ) and "SortMergeJoin [" not in get_final_plan(result_df)


def test_drop_near_duplicates_shuffles_documents_once(spark, as_at_scale):
    deduplicated_df = drop_near_duplicates(
        make_documents(
            spark, [(doc_id, make_text(doc_id % 20, 30)) for doc_id in range(30)]
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))
    assert (
        get_final_plan(deduplicated_df).count(
            "- Exchange hashpartitioning(coalesce(wanted"
        )
        == 1
    )
