"""Tests for the quality and toxicity classifiers. All text, including toxic words, is synthetic."""

import random

import numpy as np
import pytest

from stallbook.llm import quality, toxicity
from stallbook.llm.additive import fit_additive
from stallbook.llm.texts import sample_labelled_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, words
from tests.support import rows_of

TOXIC_WORDS = ["grumbix", "zöttle", "wuzzock"]
CLASSIFIERS = [
    (quality.fit_quality_model, quality.score_quality),
    (toxicity.fit_toxicity_model, toxicity.score_toxicity),
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def junk(draw, count):
    corrupt_word = draw.choice(
        [lambda word: f"{word.upper()}!!", lambda word: f"{word}###", lambda _: "la"]
    )
    return " ".join(map(corrupt_word, words(draw, count)))


def rude(draw, count):
    return " ".join(
        f"{prose(draw, 20)} {draw.choice(TOXIC_WORDS)}" for _ in range(count // 20)
    )


def fit_classifier(spark, fit, make_negative, make_positive):
    rng = random.Random(9)
    rows = [
        (n, (make_negative, make_positive)[n % 2](rng, rng.randint(20, 200)))
        for n in range(200)
    ]
    label_rows = [(n, n % 2) for n in range(200)] + [
        (9001, None),
        (None, 1),
        (777, 0),
        (0, 0),
    ]
    return fit(documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows))


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    targets = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model):
        return ((model.probabilities(features[2000:]) >= 0.5) == targets[2000:]).mean()

    main_effects, pairwise = (
        fit_additive(features[:2000], targets[:2000], 60, n_pairs) for n_pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracy(main_effects) < 0.6 and accuracy(pairwise) > 0.93


def test_additive_model_fits_non_monotonic_function():
    features = np.column_stack([np.linspace(0, 1, 1000), np.ones(1000)])
    model = fit_additive(features, (abs(features[:, 0] - 0.5) < 0.2).astype(int), 60, 1)
    low, middle, high = model.probabilities(np.array([[-5, 1], [0.5, 1], [5, 1]]))
    assert low < 0.1 and middle > 0.9 and high < 0.1


def test_text_statistics():
    stats = quality.text_statistics(b"Go go on.\nGo go on.\n#1")
    assert stats["upper_share"] == 2 / 22 and stats["symbol_share"] == 1 / 22
    assert stats["top_word_share"] == 3 / 7 and stats["stutter_share"] == 2 / 7
    assert (
        stats["repeated_line_share"] == 1 / 3 and stats["finished_line_share"] == 2 / 3
    )
    assert set(quality.text_statistics(b"").values()) == {0}


def test_quality_filter_keeps_prose_and_drops_junk_even_with_clean_prefix(spark):
    model = fit_classifier(spark, quality.fit_quality_model, junk, prose)
    rng = random.Random(10)
    rows = [(n, (junk, prose)[n % 2](rng, 80)) for n in range(40)]
    rows += [
        (41, prose(rng, 30_000)),
        (42, f"{prose(rng, 500)} {'LOOK!! HERE!! ' * 20_000}"),
    ]
    filtered = quality.filter_by_quality(
        documents(spark, rows).selectExpr("*", "-1 AS score"), model
    )
    assert filtered.columns == [*documents(spark, rows).columns, "score"]
    assert rows_of(filtered, "doc_id", "score") == [(n, -1) for n in range(1, 42, 2)]


def test_toxicity_depends_on_word_density_regardless_of_case_and_position(spark):
    model = fit_classifier(spark, toxicity.fit_toxicity_model, prose, rude)
    rng = random.Random(11)
    rows = [(n, (prose, rude)[n % 2](rng, 80)) for n in range(40)]
    rows += [
        (41, f"{prose(rng, 30)} ZÖTTLE! {prose(rng, 10)} (Zöttle)"),
        (42, f"{prose(rng, 30_000)} grumbix"),
        (43, f"{prose(rng, 3000)} {rude(rng, 20_000)}"),
    ]
    flagged = toxicity.score_toxicity(documents(spark, rows), model).filter(
        "score >= 0.7"
    )
    assert rows_of(flagged, "doc_id") == [(n,) for n in range(1, 44, 2)]


def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch):
    text = prose(random.Random(0), 100).encode()
    (expected,) = toxicity.hash_ngrams(text)
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 50)
    assert sorted(np.concatenate(list(toxicity.hash_ngrams(text)))) == sorted(expected)


def test_ratios_are_smoothed_log_count_ratios(spark):
    rows = [(n, "abcd" if n < 20 else "wxyz") for n in range(50)]
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(50)])
    model = toxicity.fit_toxicity_model(documents(spark, rows), labels_df)
    ratios = dict(zip(model.grams, model.ratios))
    assert [
        ratios[ngram] for ngram in next(toxicity.hash_ngrams(b"abcd"))
    ] == pytest.approx([np.log((21 / 22) / (1 / 32))] * 6)


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_are_defined_for_edge_cases_and_missing_labels(spark, fit, score):
    edge_cases = documents(spark, EDGE_CASE_ROWS)
    empty_model = fit(documents(spark, []), labels(spark, []))
    assert rows_of(score(edge_cases, empty_model), "score") == [(0.5,)] * len(
        EDGE_CASE_ROWS
    )
    assert score(documents(spark, []), empty_model).collect() == []
    assert (
        score(edge_cases, fit(edge_cases, labels(spark, [(9004, 1)])))
        .filter("score <= 0.5")
        .isEmpty()
    )

    scored = score(
        edge_cases, fit(edge_cases, labels(spark, [(9001, 0), (9004, 1), (9005, 1)]))
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    corpus = documents(spark, [(n, "text") for n in range(100)])
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    sample = rows_of(sample_labelled_documents(corpus, labels_df, 10))
    assert len(sample) == 10
    assert (
        rows_of(sample_labelled_documents(corpus, labels_df.repartition(4), 10))
        == sample
    )
