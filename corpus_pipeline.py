"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=CHECKPOINT_DIR corpus_pipeline.py TABLES_DIR OUTPUT

Each stage is checkpointed to shared storage, so losing an executor only requires recomputation within one stage.
All stages except the last return rows from their input and preserve its schema. See the underlying operators for
how null, empty and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orecart.llm import queries
from orecart.llm.corpus import read_table
from orecart.llm.exact_dedup import drop_exact_duplicates
from orecart.llm.jaccard import drop_near_duplicates
from orecart.llm.language import filter_by_language_score
from orecart.llm.mixing import mix_documents
from orecart.llm.packing import assemble_sequences, pack
from orecart.llm.runtime import settle
from orecart.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with null text, no letters, or a language score below the threshold."""
    return filter_by_language_score(
        docs, queries.train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ID. Rows with the same ID count as one document."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Upsampled documents keep their original IDs."""
    return mix_documents(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk a position in a training sequence."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing layout."""
    return _apply(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but the last stage retains the token IDs and concatenates them into sequences."""
    mixed_docs = _apply(STAGES[:-1], spark, sf_dir)
    return assemble_sequences(
        pack(queries.training_pieces(mixed_docs), queries.SEQUENCE_TOKENS)
    )


def _apply(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    training_sequences(build_session(), arguments.tables).write.parquet(
        arguments.output
    )
