import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orecart.llm import packing, queries
from orecart.llm.corpus import read_table
from orecart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from orecart.llm.tokenizing import tokenizer_path
from orecart.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count and its lower bound."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == starts and end <= capacity
    return len(sequences), math.ceil(
        sum(length for spans in sequences.values() for _, length in spans) / capacity
    )


def make_lengths_df(spark, lengths):
    return create_local_df(spark, enumerate(lengths), "id long, length long")


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([6, 3, 7, 4, 10]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 2, 2, 0, 4], [0, 7, 0, 6, 0])


def test_packing_preserves_all_tokens_of_every_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "again"),
        (7, "again"),
        (None, "a " * 63),
        (50, "a " * 64),
        (51, generate_text(0, 9000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    packed_df = pack(
        tokenize_and_split(docs, tokenizer_path(queries.PACKING_TOKENIZER), 64, 1),
        64,
        group_tokens=5000,
    )
    expected = list(expected_pieces(rows, 64))
    assert Counter(
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(expected)
    count_sequences(packed_df, 64)

    sequences = assemble_sequences(packed_df).collect()
    unpacked = [
        row.ids[4 * start : 4 * end]
        for row in sequences
        for start, end in pairwise([*row.offsets, 64])
    ]
    assert Counter(unpacked) == Counter(piece[-1] for piece in expected)


def test_merging_underfilled_sequences_approaches_lower_bound(spark, strained_spark):
    rng = random.Random(0)
    lengths = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(6000)]
    packed_df = pack(make_lengths_df(spark, lengths), 1000, group_tokens=40_000)
    n_sequences, lower_bound = count_sequences(packed_df, 1000)
    assert n_sequences <= 1.01 * lower_bound
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(make_lengths_df(strained_spark, lengths).repartition(5), 1000, 40_000)
    )


def test_group_carryover_is_bounded_when_all_sequences_are_underfilled():
    group = pa.table(
        {
            "group": [0] * 100,
            "lot": range(100),
            "length": [600] * 100,
            "offset": [0] * 100,
        }
    )
    group = group.append_column("sequence_id", pa.nulls(100, pa.int64())).append_column(
        "finished", [[False] * 100]
    )
    assert (
        packing._pack_group(group, 1000, passed_on=6000)["finished"]
        .to_pylist()
        .count(False)
        == 10
    )


def test_preserves_passthrough_columns(spark):
    pieces_df = make_lengths_df(spark, [3]).selectExpr(
        "length", "'a' AS group", "'b' AS row", "'c' AS offset"
    )
    assert collect_sorted_rows(pack(pieces_df, 4), "group", "row", "offset") == [
        ("a", "b", 0)
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack(make_lengths_df(spark, [length]), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()


def test_query_packs_sample_corpus_near_optimally(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    packed_df = queries.sequence_packing(spark, corpus_dir)
    pieces = expected_pieces(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect(),
        4096,
    )
    expected = sorted((*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    n_sequences, lower_bound = count_sequences(packed_df, 4096)
    assert n_sequences <= lower_bound + 1
