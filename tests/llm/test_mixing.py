import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from orecart.llm import queries
from orecart.llm.corpus import read_table
from orecart.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SOURCES = ["hot"] * 6 + ["Zebra", "apple", "", "é", "～", "🙂", None]
ROWS = [
    (n, generate_text(n, 1 + n * 7 % 90), "en", SOURCES[n % len(SOURCES)])
    for n in range(400)
]
ROWS += [(1000 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(2000, None, None, "wordless"), (2001, generate_text(0, 20_000), None, "hot")]


def compute_expected_targets(sizes, weights, config):
    """Allocate the budget by source weight, redistributing any excess until no source exceeds its repeat cap."""
    budget, targets = config.volume * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if shares[source] > config.max_repeats * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= {source: config.max_repeats * sizes[source] for source in capped}
        budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


def assert_plan_matches_recipe(plan_df, rows, config):
    doc_sizes_by_source = defaultdict(dict)
    for doc_id, text, _, source in rows:
        doc_sizes_by_source[source][doc_id] = len(split_words(text))
    sizes = {
        source: sum(doc_sizes.values())
        for source, doc_sizes in doc_sizes_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = (
        config.weights
        if isinstance(config.weights, dict)
        else dict(zip(sorted_sources, cycle(config.weights)))
    )

    plan_by_id = collect_by_id(plan_df, "size", "source_size", "target", "copies")
    assert len(plan_by_id) == len(rows)
    for source, target in compute_expected_targets(sizes, weights, config).items():
        sampling_rate = target / (sizes[source] or 1)
        for doc_id, size in doc_sizes_by_source[source].items():
            assert plan_by_id[doc_id][:3] == (
                size,
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(sampling_rate)
                <= plan_by_id[doc_id][3]
                <= math.ceil(sampling_rate)
            )
        sampled_size = sum(
            size * plan_by_id[doc_id][3]
            for doc_id, size in doc_sizes_by_source[source].items()
        )
        assert abs(sampled_size - target) <= max(doc_sizes_by_source[source].values())


@pytest.mark.parametrize(
    "recipe",
    [
        queries.MIX_CONFIG,
        MixConfig((1,), volume=9, max_repeats=3),
        MixConfig({"hot": 1, None: 3, "absent": 2}, volume=0.2),
    ],
)
def test_samples_each_source_to_within_one_document_of_target(strained_spark, recipe):
    assert_plan_matches_recipe(
        plan_mix(documents(strained_spark, ROWS), recipe), ROWS, recipe
    )


def test_query_mixes_sample_corpus_without_python_udfs(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    mix_df = queries.source_mix(spark, corpus_dir)
    assert_plan_matches_recipe(
        mix_df,
        read_table(spark, corpus_dir, "documents").drop("n_chars").collect(),
        queries.MIX_CONFIG,
    )
    assert mix_df.filter(
        "taken != size * copies"
    ).isEmpty() and "Python" not in get_executed_plan(mix_df)


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, strained_spark
):
    plan = collect_sorted_rows(
        plan_mix(documents(spark, ROWS, 1), MixConfig((1,), 0.5))
    )
    assert plan == collect_sorted_rows(
        plan_mix(documents(strained_spark, ROWS[::-1], 5), MixConfig((1,), 0.5))
    )
    assert plan != collect_sorted_rows(
        plan_mix(documents(spark, ROWS), MixConfig((1,), 0.5, seed=1))
    )


def test_repeats_documents_as_planned_with_all_columns(spark):
    docs = with_clashing_columns(documents(spark, [*ROWS, ROWS[0], (None, "no id")]))
    mixed_df = mix_documents(docs, queries.MIX_CONFIG)
    assert mixed_df.columns == docs.columns and set(
        collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(docs))
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        collect_by_id(plan_mix(docs, queries.MIX_CONFIG), "copies")
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), queries.MIX_CONFIG).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
