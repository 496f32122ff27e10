"""Queries that apply each corpus operator to a full standard table and return a compact result per row."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from holdfast.llm.decontamination import mark_contamination
from holdfast.llm.embedding_duplicates import mark_similar_vectors
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_templates import mark_template_lines
from holdfast.llm.main_text import extract_main_text
from holdfast.llm.mixing import plan_mix
from holdfast.llm.near_duplicates import mark_near_duplicates
from holdfast.llm.personal_data import find_personal_data
from holdfast.llm.quality import score_quality
from holdfast.llm.repeated_bytes import remove_repeated_bytes
from holdfast.llm.text import WORD_PATTERN

# The standard mix: weights assigned to sources round-robin, a budget of 1.5x the corpus, at most 2x upsampling per source.
STANDARD_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_rate": 2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return mark_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and a digest of the matched items."""
    marked_df = mark_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_cols = size("item_ids").cast("long").alias("n_items"), sha2(
        _join_with_commas("item_ids"), 256
    ).alias("items_sha256")
    return marked_df.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality (overall and per view) and of being toxic."""
    scored_df = score_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id", "quality_score", "kept", "text_score", "metadata_score", "toxic_score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    marked_df = mark_template_lines(read(spark, data_dir, "documents"))
    return marked_df.selectExpr(
        "doc_id", "clean_text AS text", "bigint(size(dropped_lines)) AS n_dropped_lines"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, matched by phrase (base) or by notice; ``score`` is the maximum containment."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word_no").alias("first_word"),
        array_max("mentions.word_no").alias("last_word"),
        _join_with_commas(array_sort(array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        _join_with_commas("licenses").alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based (base) PII spans, plus all detected spans."""
    base_spans = F.filter("personal_data", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
        )

    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan_df = plan_mix(read(spark, data_dir, "documents"), **STANDARD_MIX)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes removed as duplicates of earlier documents, and a digest of the rest."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and connected component, and whether deduplication keeps it."""
    return mark_similar_vectors(read(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


# Brute-force DuckDB reference queries that produce the same results.
BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), places AS (
    SELECT *, unnest(generate_series(1, len(words))) AS start FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, words[start:start + size - 1] AS content
    FROM places WHERE item_id IS NOT NULL AND start + size - 1 <= len(words)
), runs AS (
    SELECT doc_id, start, words[start:start + size - 1] AS content
    FROM places, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word_no
    FROM runs JOIN windows USING (content)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, n_words
"""

SIMILAR_VECTORS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
