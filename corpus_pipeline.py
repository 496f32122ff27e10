"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import decontaminate
from holdfast.llm.line_templates import TemplateSettings, drop_template_lines
from holdfast.llm.mixing import mix_sources
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.quality import drop_low_quality
from holdfast.llm.queries import STANDARD_MIX, read
from holdfast.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines except in their first document, so a text with many near duplicates is not lost."""
    return drop_template_lines(docs, TemplateSettings(keep_first=True))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the standard source weights."""
    return mix_sources(docs, **STANDARD_MIX)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in shared storage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="where to write the mix; it must not exist yet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
