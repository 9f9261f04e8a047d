"""Language identification by kernel ridge regression on a string kernel.

Uses the normalised blended-spectrum presence kernel: the number of distinct byte n-grams (up to ``MAX_NGRAM_LENGTH``)
that two texts share, divided by the geometric mean of their distinct n-gram counts. The Nystrom approximation restricts
the regression to kernels against a small set of landmark texts, so the normal equations have one row per landmark and
can be aggregated on the executors. One one-vs-rest regression is fitted per language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    row_number,
    xxhash64,
)

from orecart.llm.corpus import sanitize_utf8
from orecart.llm.runtime import settle, ship_package
from orecart.session import shuffle_partitions, create_local_df

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 18
MAX_LANGUAGES = 256

EXAMPLES_PER_TASK = 1000
TEXTS_PER_BATCH = 128
SLOTS_PER_BATCH = 8192
BYTES_PER_PASS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per n-gram hash slot and language.

    ``weights`` is the product of the landmark presence matrix and the regression coefficients. Multiplying a text's
    presence vector by it gives the weighted sum of its landmark kernels, but needs only one column per language.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and score (that language's share of the positive raw scores)."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        raw_scores = presence_product(
            [hash_ngrams(text) for text in texts], self.weights.__getitem__
        ).astype(np.float64)
        clipped_scores = np.maximum(raw_scores, 0) + 1e-9
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        labels = [
            self.languages[i] if valid else UNDETERMINED
            for i, valid in zip(raw_scores.argmax(axis=1), has_letters)
        ]
        return (
            labels,
            clipped_scores.max(axis=1) / clipped_scores.sum(axis=1) * has_letters,
        )


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = 3000,
    num_landmarks: int = 768,
    ridge: float = 0.03,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring duplicates, unlabelled rows and texts without letters.

    Args:
        examples_per_language: Maximum sample size per language. Sampling is by text hash, so it is deterministic.
        num_landmarks: Number of examples to use as landmarks, split evenly across languages.
        ridge: Regularisation penalty on the norm of each regression function.
    """
    spark = labelled_df.sparkSession
    ship_package(spark)
    examples_df = _sample_per_language(labelled_df, examples_per_language)
    counts = dict(examples_df.groupBy("lang").count().collect())
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32))

    landmarks = _Landmarks(
        examples_df.filter(col("rank") <= max(1, num_landmarks // len(languages)))
    )
    num_partitions = min(
        shuffle_partitions(spark), -(-sum(counts.values()) // EXAMPLES_PER_TASK)
    )
    augmented_matrix = _normal_equations(
        examples_df.repartition(num_partitions), landmarks, languages
    )
    normal_matrix, rhs = np.split(augmented_matrix, [len(augmented_matrix)], axis=1)
    coefficients = np.linalg.solve(
        normal_matrix + ridge * landmarks.gram() + 1e-6 * np.eye(len(normal_matrix)),
        rhs,
    )
    return LanguageModel(languages, landmarks.weights(coefficients))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. All rows and
    columns are preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.0
) -> DataFrame:
    """Return, unchanged, the rows whose language is identified with a score of at least ``min_score``.

    An empty model cannot score texts, so it keeps every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the sorted, distinct hash slots of the lower-cased text's byte n-grams."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    is_present = np.zeros(1 << HASH_BITS, bool)
    for start in range(0, len(data), BYTES_PER_PASS):
        chunk = (
            data[start : start + BYTES_PER_PASS + MAX_NGRAM_LENGTH - 1].astype(
                np.uint32
            )
            + 1
        )
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + chunk[offset:]) * np.uint32(0x9E3779B1)
            is_present[(hashes >> (32 - HASH_BITS)).astype(np.intp)] = True
    return np.flatnonzero(is_present)


def presence_product(
    slots_per_text: Sequence[np.ndarray], get_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply the normalised presence matrix of ``slots_per_text`` by a matrix with one row per hash slot.

    ``get_rows`` fetches rows of that matrix in bounded batches, and only for slots that occur in at least one text.
    """
    sizes = np.array([len(slots) for slots in slots_per_text])
    slots = np.concatenate(slots_per_text)
    is_used = np.zeros(1 << HASH_BITS, bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    presence = np.zeros((len(slots_per_text), len(used_slots)), bool)
    presence[
        np.repeat(np.arange(len(slots_per_text)), sizes),
        (np.cumsum(is_used) - 1)[slots],
    ] = True
    batches = (
        slice(start, start + SLOTS_PER_BATCH)
        for start in range(0, len(used_slots), SLOTS_PER_BATCH)
    )
    return (
        sum(
            presence[:, batch].astype(np.float32) @ get_rows(used_slots[batch])
            for batch in batches
        )
        / np.sqrt(sizes)[:, None]
    )


class _Landmarks:
    """Bit-packed presence matrix with one bit per hash slot and landmark text."""

    def __init__(self, examples_df: DataFrame):
        @arrow_udf("binary")
        def build_presence_bitmaps(texts: pa.Array) -> pa.Array:
            vectors = (
                np.bincount(hash_ngrams(text), minlength=1 << HASH_BITS)
                for text in _iter_strings(texts)
            )
            return pa.array(
                [np.packbits(vector).tobytes() for vector in vectors], pa.binary()
            )

        # Collects 32 KB per landmark to the driver, regardless of text length.
        rows = sorted(
            examples_df.select("lang", "rank", build_presence_bitmaps("text")).collect()
        )
        bitmaps = np.array([np.frombuffer(bits, np.uint8) for _, _, bits in rows])
        blocks = (
            np.unpackbits(bitmaps[start : start + 8], axis=1)
            for start in range(0, len(rows), 8)
        )
        self._bits = np.stack(
            [np.packbits(block, axis=0)[0] for block in blocks], axis=1
        )
        self._norms = np.sqrt(np.bitwise_count(bitmaps).sum(axis=1))

    def kernels(self, texts: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return (
            presence_product([hash_ngrams(text) for text in texts], self._rows)
            / self._norms
        )

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of pairwise landmark kernels."""
        return sum(rows.T @ rows for _, rows in self._used_rows()) / np.outer(
            self._norms, self._norms
        )

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(self._bits), coefficients.shape[1]), np.float32)
        for slots, rows in self._used_rows():
            weights[slots] = rows @ (coefficients / self._norms[:, None])
        return weights

    def _rows(self, slots: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[slots], axis=1, count=len(self._norms)).astype(
            np.float32
        )

    def _used_rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        used_slots = np.flatnonzero(self._bits.any(axis=1))
        return (
            (slots, self._rows(slots))
            for slots in np.array_split(
                used_slots, -(-len(used_slots) // SLOTS_PER_BATCH)
            )
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(labelled_df: DataFrame, max_per_language: int) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language and assign each a pseudorandom ``rank``."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & _has_letter()).withColumn(
        "lot", xxhash64("text")
    )
    language_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Downsample before the shuffle, so each language's task receives only about twice the requested sample size.
    fractions = [
        (lang, (2 * max_per_language + 20) / count) for lang, count in language_counts
    ]
    fractions_df = broadcast(
        create_local_df(
            labelled_df.sparkSession, fractions, "lang string, share double"
        )
    )
    sampled_df = valid_df.join(fractions_df, "lang").filter(
        col("lot") / 2.0**64 + 0.5 <= col("share")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    ranked_df = (
        sampled_df.select("lang", "lot", "text")
        .distinct()
        .select("lang", "text", rank.alias("rank"))
    )
    return settle(ranked_df.filter(col("rank") <= max_per_language))


def _normal_equations(
    examples_df: DataFrame, landmarks: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Return the augmented matrix [K'K | K'Y] for the examples' kernel matrix K and one-hot language labels Y."""
    broadcast_landmarks = examples_df.sparkSession.sparkContext.broadcast(landmarks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(_iter_strings(batch["text"]), _iter_strings(batch["lang"]))
        )
        total = 0
        for row_batch in _iter_batches(rows):
            texts, labels = zip(*row_batch)
            kernels = broadcast_landmarks.value.kernels(texts)
            total = total + kernels.T @ np.hstack(
                [kernels, [[label == lang for lang in languages] for label in labels]]
            )
        if np.ndim(total):
            yield pa.record_batch(
                {"landmark": np.arange(len(total)), "sums": list(total)}
            )

    def merge_partial_sums(table: pa.Table) -> pa.Table:
        return pa.table(
            {"landmark": table["landmark"][:1], "sums": [sum(table["sums"].to_numpy())]}
        )

    schema = "landmark long, sums array<double>"
    totals = (
        examples_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    broadcast_landmarks.unpersist()
    return np.stack(totals.sort_by("landmark")["sums"].to_numpy())


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    ship_package(spark)
    # The broadcast model takes 1 MB per language.
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            labels, scores = zip(
                *map(broadcast_model.value.predict, _iter_batches(_iter_strings(texts)))
            )
            columns = [
                pa.array([label for batch in labels for label in batch]),
                pa.array(np.concatenate(scores)),
            ]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    return predict_batches(sanitize_utf8("text"))


def _iter_strings(values: pa.Array) -> Iterator[str]:
    return (value.as_py() for value in values)


def _iter_batches(items: Iterable) -> Iterator[list]:
    iterator = iter(items)
    while batch := list(islice(iterator, TEXTS_PER_BATCH)):
        yield batch
