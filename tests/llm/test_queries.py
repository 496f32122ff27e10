"""Test the predefined corpus queries and the pipeline on standard, edge-case and empty tables."""

import re
from hashlib import sha256
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm import queries
from holdfast.session import materialize
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    tokenize,
)
from tests.llm.test_repeated_bytes import reference_removal_masks

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings")


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{small_data}/{table}.parquet").slice(0, 0),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def collect_native_rows(df):
    rows = df.collect()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )
    return rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.similar_vectors, queries.SIMILAR_VECTORS_SQL),
    ],
    ids=["benchmark", "vectors"],
)
def test_query_matches_reference_sql(spark, small_data, query, sql):
    assert_same_rows(query(spark, small_data), run_sql(sql, small_data))


def test_page_texts_extracts_article_content(spark, medium_data):
    pages = {
        row["page_id"]: row["html"]
        for row in pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    }
    extracted = queries.page_texts(spark, medium_data).collect()
    assert len(extracted) == len(pages)
    for row in extracted:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_license_labels_counts_phrase_mentions(spark, small_data, texts):
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    phrases = [(tuple(phrase.split()), label) for phrase, label in labels.items()]
    for row in collect_native_rows(queries.license_labels(spark, small_data)):
        tokens = tuple(tokenize(texts[row.doc_id]))
        mentions = {
            pos: label
            for pos in range(len(tokens))
            for phrase, label in phrases
            if tokens[pos : pos + len(phrase)] == phrase
        }
        base_labels = ",".join(sorted(set(mentions.values())))
        assert row[1:6] == (
            len(tokens),
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
            base_labels,
        )
        assert (
            set(mentions.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
        assert ("mit" in row.labels) == ("mit license" in " ".join(tokens))


def test_source_mix_upsamples_to_150_percent(spark, medium_data):
    rows = collect_native_rows(queries.source_mix(spark, medium_data))
    total = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * total
    )
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * total, rel=0.05)
    for source, target in {(row.source, row.target) for row in rows}:
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.05
        )
    assert all(row.taken <= 2 * row.size for row in rows)


def test_repeated_passages_counts_and_digest_match_reference(spark, small_data, texts):
    masks = reference_removal_masks(list(texts.items()), 50)
    for row in queries.repeated_passages(spark, small_data).collect():
        mask = masks[row.doc_id, texts[row.doc_id]]
        text = np.frombuffer(texts[row.doc_id].encode(), np.uint8)
        n_spans = np.diff(mask, prepend=False, append=False).sum() // 2
        assert row[1:] == (
            len(text),
            mask.sum(),
            n_spans,
            sha256(text[~mask]).hexdigest(),
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.license_labels,
        queries.personal_data_spans,
        queries.repeated_passages,
        queries.similar_vectors,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_each_pipeline_stage_takes_effect(spark, small_data, texts):
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pylist()
    clean_ids = [row["doc_id"] for row in labels if row["quality"] and not row["toxic"]]
    word_pool = " ".join(texts[doc_id] for doc_id in clean_ids).split()[::-1]
    unique_texts = [
        " ".join(word_pool[start : start + 300]) for start in range(0, 3000, 300)
    ]
    benchmark_text = max(
        pq.read_table(f"{small_data}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    injected = {
        500 + i: f"{unique_texts[i]}\nThis page was viewed {i} times" for i in range(6)
    }
    injected |= {
        510: unique_texts[6],
        511: replace_random_words(unique_texts[6], 1, 1),
        512: f"{unique_texts[7]} {benchmark_text}",
    }
    # Synthetic low-quality text: every word is followed by symbols.
    injected[513] = unique_texts[8].replace(" ", "### ")
    rows = [
        (doc_id, text, f"source {doc_id % 3}")
        for doc_id, text in (texts | injected).items()
    ]

    docs, stage_outputs = (
        make_documents(spark, rows + make_edge_case_documents(1000)),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, small_data), name)
        stage_outputs[name] = {
            row["doc_id"]: row["text"] for row in collect_and_check_passthrough(docs)
        }

    assert {*clean_ids, *injected} - set(stage_outputs["quality"]) == {513}
    assert [stage_outputs["line_dedup"][500 + i] for i in range(6)] == [
        injected[500],
        *unique_texts[1:6],
    ]
    assert set(injected) - set(stage_outputs["near_dedup"]) == {511, 513}
    assert set(injected) - set(stage_outputs["decontamination"]) == {511, 512, 513}
    assert set(stage_outputs["mixing"]) <= set(
        stage_outputs["decontamination"]
    ) and docs.count() > len(stage_outputs["decontamination"])
