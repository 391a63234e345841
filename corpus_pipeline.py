"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the documents returned by the previous stage, and the directory of the
source tables. All stages but the last preserve their input columns, and update ``n_chars`` wherever
they remove text.

In every stage, texts are processed in full regardless of length, extra columns pass through unchanged
regardless of their names and nulls, and empty input produces empty output.

When run as a script, it takes the directory of the source tables and a new directory for the packed pieces.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.llm.decontamination import decontaminate
from snowtrawl.llm.harmonic_packing import pack_harmonic
from snowtrawl.llm.line_dedup import deduplicate_lines
from snowtrawl.llm.quality import MIN_WORDS, fit_bands, filter_by_quality
from snowtrawl.llm.queries import read_parquet_table
from snowtrawl.llm.simhash import drop_near_duplicates
from snowtrawl.llm.tasks import repartition_if_small
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.session import build_session, configure


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible, or repetitive for their length and type in this corpus.

    Null and empty texts are too short. Duplicate rows get the same result, and ratio thresholds are inclusive.
    """
    docs = _prepare_documents(spark, docs)
    return filter_by_quality(docs, fit_bands(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and drop documents that become too short.

    Documents are ordered by id (nulls last), then by text hash. Null, empty and other unmodified
    texts are kept, and rows with the same id and text get the same result.
    """
    return deduplicate_lines(_prepare_documents(spark, docs), min_words=MIN_WORDS)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by id (nulls last), then by text hash.

    Exact duplicates belong to one cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(_prepare_documents(spark, docs))


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove isolated benchmark passages from the rest.

    A document with exactly 5% of its words matched counts as contaminated. Null and empty texts are kept,
    and duplicate rows get the same result.
    """
    return decontaminate(
        _prepare_documents(spark, docs), read_parquet_table(spark, sf_dir, "benchmark")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces, each with its token ids and their checksum, into sequences.

    A null or empty text yields only the end token, and duplicate rows are each packed. Pieces of equal
    length are packed in arrival order. Extra columns are dropped.
    """
    return pack_harmonic(_prepare_documents(spark, docs)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor recomputes only part of one stage. Each checkpoint is deleted once the next is written.
    """
    docs = read_parquet_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchDir(spark, name)
        docs = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return repartition_if_small(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder to write the pieces to as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
