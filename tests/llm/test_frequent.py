import numpy as np
import pyarrow as pa
import pytest

from orecart.llm import frequent
from orecart.llm.frequent import PreTokenCounts, frequent_pre_tokens
from orecart.llm.queries import COUNTING_TOKENIZER
from orecart.llm.tokenizing import CachingTokenizer, tokenizer_path
from tests.llm.support import documents


@pytest.fixture(scope="module")
def tokenizer(spark):
    return spark.sparkContext.broadcast(
        CachingTokenizer(tokenizer_path(COUNTING_TOKENIZER))
    )


def test_counts_pre_tokens_at_end_of_last_document(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(frequent, "TALLIES_PER_TASK", 2)
    texts = [" spread"] * 5000 + [
        " early" * 3000 + " rare" + " late" * 6000 + " overlongforanykeyatall" * 7000
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert frequent_pre_tokens(docs, tokenizer, 3) == [" late", " spread", " early"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_returns_no_pre_tokens(spark, tokenizer, texts):
    assert (
        frequent_pre_tokens(documents(spark, list(enumerate(texts))), tokenizer, 3)
        == []
    )


def test_pruning_preserves_counts_of_retained_pre_tokens(monkeypatch):
    monkeypatch.setattr(frequent, "ENTRIES_PER_SUM", 4)
    [batch] = frequent._counts_to_batch(
        (PreTokenCounts(pa.array([str(n), "all"]), np.array([1, 2])) for n in range(9)),
        1,
    )
    assert batch.to_pylist() == [{"pre_tokens": ["all"], "counts": [18]}]


def test_handles_partition_larger_than_aggregation_buffer(spark, tokenizer):
    numbers = " ".join(map(str, range(frequent.ENTRIES_PER_SUM)))
    docs = documents(
        spark, [(1, numbers + " both" * 3), (2, " both" * 3 + " last" * 4)]
    ).coalesce(1)
    assert frequent_pre_tokens(docs, tokenizer, 2) == [" both", " last"]
