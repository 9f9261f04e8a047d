import random
import zlib

import numpy as np
import pytest

from orecart.llm import language, queries
from orecart.llm.corpus import read_table
from orecart.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    presence_product,
    hash_ngrams,
)
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import collect_sorted_rows

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ta nu",
    "bb": "ker ston wil dra mi",
    "cc": "жи ло ва ре ka",
}


def generate_text(lang, seed, n_words=20):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


EXAMPLES = [(n, generate_text(lang, n), lang) for lang in SYLLABLES for n in range(15)]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text("aa", -1), None),
        *[EXAMPLES[0]] * 50,
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, EXAMPLES + ignored_rows)), ridge=0.1
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    def compute_kernel_matrix(texts):
        input_ngrams, train_ngrams = (
            [set(hash_ngrams(text)) for text in corpus]
            for corpus in (texts, [row[1] for row in EXAMPLES])
        )
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in train_ngrams]
                for a in input_ngrams
            ]
        )

    targets = [[lang == name for name in model.languages] for _, _, lang in EXAMPLES]
    coefficients = np.linalg.solve(
        compute_kernel_matrix([row[1] for row in EXAMPLES])
        + 0.1 * np.eye(len(EXAMPLES)),
        targets,
    )
    unseen_texts = [generate_text(lang, "new") for lang in SYLLABLES]
    scores = presence_product(
        [hash_ngrams(text) for text in unseen_texts], model.weights.__getitem__
    )
    assert model.languages == list(SYLLABLES)
    assert scores == pytest.approx(
        compute_kernel_matrix(unseen_texts) @ coefficients, abs=2e-3
    )


def test_ngram_hashing_covers_full_text_for_any_chunk_size(monkeypatch):
    text = generate_text("aa", 0, 2000) + generate_text("cc", 0)
    expected = hash_ngrams(text)
    monkeypatch.setattr(language, "BYTES_PER_PASS", 7)
    assert np.array_equal(hash_ngrams(text), expected) and len(expected) > len(
        hash_ngrams(text[:-50])
    )


def test_predicts_language_for_every_row(spark, model):
    lang_by_text = {None: "und", "": "und", "12 + 3 🙂": "und"}
    lang_by_text |= {
        generate_text("bb", "x").upper(): "bb",
        generate_text("cc", "x", 100_000): "cc",
    }
    docs = with_clashing_columns(
        documents(
            spark, [(None, text, "aa") for text in [*lang_by_text, *lang_by_text]]
        )
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == 2 * len(lang_by_text)
    assert all(row.lang_pred == lang_by_text[row.text] for row in predictions)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.7 < row.score <= 1
        for row in predictions
    )


def test_filter_drops_undetermined_and_low_score_documents(spark, model):
    multilingual_text = " ".join(generate_text(lang, "x") for lang in SYLLABLES)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (1, generate_text("aa", "x")),
                (2, multilingual_text),
                (3, "42"),
                (4, None),
            ],
        )
    )
    assert filter_by_language_score(docs, model).columns == docs.columns
    assert collect_sorted_rows(filter_by_language_score(docs, model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language_score(docs, model, min_score=0.6), "doc_id", "score"
    ) == [(1, "mine")]


def test_empty_model_predicts_undetermined_and_keeps_documents_with_text(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert collect_by_id(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {1: ("und", 0), 2: ("und", 0)}
    assert collect_sorted_rows(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels = collect_by_id(read_table(spark, corpus_dir, "documents"), "lang")
    predictions = collect_by_id(
        queries.language_id(spark, corpus_dir), "held_out", "lang_pred"
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert predictions.keys() == labels.keys() and {
        doc_id for doc_id in predictions if predictions[doc_id][0]
    } == set(held_out_ids)
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (
            n,
            generate_text("aa", n),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "aa",
        )
        for n in range(30)
    ]
    assert queries.train_language_model(documents(spark, rows)).languages == ["aa"]
