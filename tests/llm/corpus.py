"""Helpers for building and checking small test corpora. All text is synthetic."""

import io
import random
import re
import string
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Column names that collide with the operators' internal columns or need quoting.
CLASHING_COLUMNS = [
    "attached",
    "WANTED",
    "computed",
    "digest",
    "node",
    "leader",
    "position",
    "key",
    "a.b",
    "c d",
]
CLASHING_COLUMNS += [
    "content",
    "hash",
    "spans",
    "variant",
    "views",
    "words",
    "page",
    "root",
    "rate",
]
# Output columns, which overwrite input columns of the same name.
REPLACED_COLUMNS = [
    "kept",
    "class_id",
    "n_words",
    "clean_text",
    "size",
    "copy_no",
    "kept_bytes",
    "personal_data",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def make_text(seed, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = make_text(rng.random(), 1)
    return " ".join(tokens)


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Build rows covering null, empty, wordless and very long texts, a null ID, a duplicate row and a duplicate ID."""
    texts = [
        None,
        "",
        " \n\n ",
        "?!",
        "x" * 200_000,
        make_text("long", 40_000),
        "😀 İ K ß\r\n\x00",
    ]
    duplicate_row = (first_id + 10, make_text("twice", 30))
    return [
        *enumerate(texts, first_id),
        (None, make_text("no id", 30)),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], make_text("same id", 30)),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, source) tuples, adding columns to test name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array(
                [("en", "de", None)[len(row[1] or "") % 3] for row in rows], pa.string()
            ),
            "source": pa.array([(*row, None)[2] for row in rows], pa.string()),
            "n_chars": pa.array(
                [row[1] and len(row[1]) or None for row in rows], pa.int64()
            ),
        }
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS + REPLACED_COLUMNS)
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect all rows, asserting that ``CLASHING_COLUMNS`` passed through unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert not any(name.endswith("_") for name in df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input columns of all shuffles in the physical plan, asserting that it has at least one shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Return a component label for each node. Two nodes share a label if and only if they are connected."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        if old_label != new_label:
            labels = [new_label if label == old_label else label for label in labels]
    return labels
