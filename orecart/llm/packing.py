"""Pack documents into training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of bounded size, and each
group is packed with best-fit decreasing. Nearly full sequences are marked as finished. The rest become the items of
the next level, where several groups are merged and packed the same way, until one group remains.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from orecart.llm.buffers import lengths_to_offsets, concat_ranges, iter_text_chunks
from orecart.llm.corpus import sanitize_utf8
from orecart.llm.runtime import settle, ship_package
from orecart.llm.tokenizing import CachingTokenizer
from orecart.session import union_by_name

FAN_IN = 8
NEARLY_FULL = 0.998
# Each piece counts as at least this many tokens when sizing groups, which also bounds the row count per group.
ROW_TOKENS = 128


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split the result every ``capacity`` tokens.

    Null text is treated as empty and yields one piece with only the EOS token. Every row is a document, even if its id
    is null or duplicated, because mixing repeats documents on purpose. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``, and ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(CachingTokenizer(tokenizer_file))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                token_ids, offsets = broadcast_tokenizer.value.encode(chunk)
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
                yield _build_pieces_batch(
                    batch["doc_id"][chunk.rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - piece_indices * capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(4 * lengths)),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def pack(pieces_df: DataFrame, capacity: int, group_tokens: int = 1 << 24) -> DataFrame:
    """Bin-pack pieces into sequences of up to ``capacity`` tokens, adding ``sequence_id`` and ``offset`` to each.

    Offsets start at 0 and leave no gaps. Every row is placed, including duplicates, and keeps its other columns;
    existing ``sequence_id`` and ``offset`` columns are overwritten. The result depends only on the input rows, and
    empty input gives empty output.

    Args:
        pieces_df: Rows with a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
        group_tokens: Approximate number of tokens that one task packs at a time.
    """
    ship_package(pieces_df.sparkSession)
    materialized_df = settle(pieces_df.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    invalid_count_expr = count_if(length.isNull() | ~length.between(1, capacity))
    total_load, num_invalid = materialized_df.agg(
        zeroifnull(F.sum(greatest(length, lit(ROW_TOKENS)))), invalid_count_expr
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")

    num_groups = max(1, ceil(total_load / group_tokens))
    row_hash = xxhash64(struct("*"))
    items_df = materialized_df.select(
        pmod(row_hash, lit(num_groups)).alias("group"),
        row_hash.alias("lot"),
        length.alias("length"),
        lit(None).cast("long").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        lit(False).alias("finished"),
        struct("*").alias("row"),
    )
    schema = items_df.schema.toNullable()

    def pack_level(df: DataFrame, passed_on: int) -> DataFrame:
        return df.groupBy("group").applyInArrow(
            lambda table: _pack_group(table, capacity, passed_on), schema
        )

    finished_dfs = []
    while num_groups > 1:
        packed_df = settle(pack_level(items_df, group_tokens // FAN_IN))
        finished_dfs.append(packed_df.filter("finished"))
        num_groups = ceil(num_groups / FAN_IN)
        items_df = packed_df.filter(~col("finished")).withColumn(
            "group", col("group") % num_groups
        )
    return union_by_name([*finished_dfs, pack_level(items_df, 0)]).select(
        "row.*", "sequence_id", "offset"
    )


def _pack_group(table: pa.Table, capacity: int, passed_on: int) -> pa.Table:
    """Pack the items of one group: individual pieces at the first level, unfinished sequences at later levels.

    The least-filled sequences carry over to the next level, up to ``passed_on`` tokens in total. This cap keeps groups
    from growing between levels, even if no sequence ever fills up.
    """
    table = table.sort_by("lot")
    lengths = table["length"].to_numpy()
    if table["sequence_id"].null_count:
        sequence_ids = (table["group"][0].as_py() << 32) + np.arange(len(table))
    else:
        sequence_ids = table["sequence_id"].to_numpy()
    item_ids, row_to_item = np.unique(sequence_ids, return_inverse=True)
    bin_ids, offsets = best_fit_decreasing(
        np.bincount(row_to_item, lengths).astype(np.int64), capacity
    )

    row_to_bin = bin_ids[row_to_item]
    bin_tokens = np.bincount(row_to_bin, lengths)
    bins_by_fill = np.argsort(bin_tokens, kind="stable")
    is_finished = bin_tokens >= NEARLY_FULL * capacity
    is_finished[bins_by_fill] |= (
        np.cumsum(
            np.bincount(row_to_bin, np.maximum(lengths, ROW_TOKENS))[bins_by_fill]
        )
        > passed_on
    )

    updated_columns = {
        "sequence_id": item_ids[row_to_bin],
        "offset": table["offset"].to_numpy() + offsets[row_to_item],
        "finished": is_finished[row_to_bin],
    }
    return pa.table(
        {name: updated_columns.get(name, table[name]) for name in table.column_names}
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Put each item, largest first, into the fullest bin that has room for it.

    Returns:
        Each item's bin id (the index of the first item placed in that bin) and its offset within the bin.
    """
    bin_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    order = np.argsort(-sizes, kind="stable")
    open_bins: list[tuple[int, int]] = []
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(position) if position < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with ``sequence_id``, ``ids`` and piece start ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return grouped_df.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
