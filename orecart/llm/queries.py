"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from orecart.llm.chat import format_conversations
from orecart.llm.corpus import read_table
from orecart.llm.exact_dedup import find_exact_duplicates
from orecart.llm.html_extraction import extract_main_text
from orecart.llm.jaccard import find_near_duplicate_groups
from orecart.llm.language import LanguageModel, fit_language_model, identify_languages
from orecart.llm.mixing import MixConfig, plan_mix
from orecart.llm.packing import tokenize_and_split, pack
from orecart.llm.runtime import settle
from orecart.llm.search import quantize, top_inner_products
from orecart.llm.suffix_dedup import remove_repeated_passages
from orecart.llm.token_counts import count_tokens
from orecart.llm.tokenizing import tokenizer_path

MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)
SHINGLE_WORDS, SIMILARITY = 4, 0.85
PASSAGE_BYTES = 50
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a mix 1.5 times the corpus size."""
    plan_df = plan_mix(read_table(spark, sf_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return per-document removal counts and a hash of the remainder."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping any that is a prefix of another."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, SIMILARITY
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the document was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions_df = identify_languages(docs, train_language_model(docs))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on three quarters of the labelled documents, holding out the rest for evaluation."""
    return fit_language_model(docs.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_layout(read_table(spark, sf_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece's sequence and offset, with its token ids replaced by a checksum."""
    return pack(
        training_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split them into pieces that fit in a training sequence."""
    return tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector, find the five other vectors with the highest inner product."""
    vectors_df = settle(quantize(read_table(spark, sf_dir, "embeddings"), VECTOR_SCALE))
    return top_inner_products(
        vectors_df.filter(col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 1024-token context."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
