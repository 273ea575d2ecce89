"""Tests for toxicity, quality and language models on held-out texts. Toxic words are synthetic."""

import random
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text, table
from tillhouse.llm import queries
from tillhouse.llm.language import fit_languages
from tillhouse.llm.quality import (
    compute_document_statistics,
    fit_quality,
    fit_isotonic,
    text_statistics,
)
from tillhouse.llm.toxicity import fit_toxicity

LANGUAGE_SYLLABLES = {
    "aa": ("ba", "de", "ki", "lo", "mu"),
    "bb": ("sch", "ü", "tz", "ein", "or"),
    "cc": ("ко", "ни", "ра", "жу", "ты"),
}


def generate_toxic_text(seed):
    return f"{generate_text(seed, 60)} grumbx{generate_text(seed, 1)} {generate_text(-seed, 30)} Zorgle!"


@pytest.mark.parametrize("most", [100, 20_000])
def test_learns_toxicity_when_most_positives_are_unlabelled(spark, most):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 90))
        for n in range(1, 600)
    ]
    positives_df = table(
        spark, "doc_id bigint", [(n,) for n in (*range(15, 600, 15), 15, None)]
    )
    model = fit_toxicity(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        positives_df,
        0.2,
        max_unlabelled=most,
    )

    toxic = [(1, generate_toxic_text(n)) for n in range(700, 740)] + [
        (1, EDGE_CASE_ROWS[-1][1] + generate_toxic_text(1))
    ]
    held_out = (
        toxic + [(0, generate_text(n, 90)) for n in range(800, 840)] + EDGE_CASE_ROWS
    )
    scores = collect_tuples(
        make_documents_df(spark, held_out).select("doc_id", model.score("text"))
    )
    assert len(scores) == len(held_out)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (label == 1) for label, score in scores
    )


def generate_rare_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def fit_toxicity_model(spark, toxic, clean, **sample_limits):
    positives_df = table(spark, "doc_id bigint", list(zip(range(len(toxic)))))
    prior = len(toxic) / (len(toxic) + len(clean))
    return fit_toxicity(
        make_documents_df(spark, enumerate(toxic + clean)),
        positives_df,
        prior,
        **sample_limits,
    )


def score_texts(spark, model, texts):
    return np.ravel(
        collect_tuples(
            make_documents_df(spark, enumerate(texts)).select(model.score("text"))
        )
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    toxic_words = generate_rare_words(0, 3000)

    def make_toxic_texts(seed):
        shuffled = random.Random(seed).sample(toxic_words, len(toxic_words))
        return [
            f"{generate_text(batch[0], 20)} {' '.join(batch)}"
            for batch in batched(shuffled, 10)
        ]

    toxic = [text for seed in range(6) for text in make_toxic_texts(seed)]
    model = fit_toxicity_model(
        spark, toxic, [generate_text(n, 30) for n in range(12_000)]
    )
    baseline, *word_scores = score_texts(spark, model, ["", *toxic_words])
    assert sum(score > baseline for score in word_scores) == 3000
    assert sum(score_texts(spark, model, make_toxic_texts(6)) >= 0.5) == 300
    assert (
        max(
            score_texts(
                spark, model, [generate_text(n, 30) for n in range(20_000, 20_300)]
            )
        )
        < 0.5
    )


def test_near_duplicate_positives_do_not_displace_other_toxic_words(spark):
    toxic_words = generate_rare_words(1, 20)
    benign_words = generate_rare_words(2, 400)
    toxic = [f"{' '.join(benign_words)} zorgle {n}" for n in range(300)]
    toxic += [f"{generate_text(n, 30)} {toxic_words[n % 20]}" for n in range(200)]
    clean = [
        f"{generate_text(n, 30)} {benign_words[n % 400]}" for n in range(1000, 4400)
    ]
    model = fit_toxicity_model(spark, toxic, clean[:3000])
    held_out = [f"{generate_text(word, 30)} {word}" for word in toxic_words]
    assert sum(score_texts(spark, model, held_out) >= 0.5) == 20
    assert max(score_texts(spark, model, clean[3000:])) < 0.5


def test_stems_are_counted_over_all_distinct_texts_regardless_of_sampling(spark):
    toxic_words = generate_rare_words(3, 30)
    toxic = [f"{generate_text(n, 30)} {toxic_words[n % 30]}" for n in range(180)]
    clean = [generate_text(n, 30) for n in range(1000, 2600)]
    full_model = fit_toxicity_model(spark, toxic, clean)
    sampled_model = fit_toxicity_model(
        spark, toxic + ["xyzzy"] * 9, clean, max_positives=30, max_unlabelled=200
    )
    assert (
        len(sampled_model.vocabulary.keys) == len(full_model.vocabulary.keys) >= 30 * 7
    )
    assert sampled_model.vocabulary.keys.tolist() == full_model.vocabulary.keys.tolist()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_toxicity_score_defaults_to_prior_without_positive_labels(spark, rows):
    model = fit_toxicity(
        make_documents_df(spark, rows), table(spark, "doc_id bigint", []), 0.1
    )
    scores = collect_tuples(
        make_documents_df(spark, EDGE_CASE_ROWS[:4]).select(model.score("text"))
    )
    assert scores == [(pytest.approx(0.1),)] * 4


def generate_low_quality_text(seed):
    words = generate_text(seed, 30 + seed % 90).split()
    return [
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
        " ### ".join(words),
    ][seed % 3]


def generate_mixed_quality_rows(seeds):
    return [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 4 == 0
                else generate_text(n, 30 + n % 90) + "."
            ),
        )
        for n in seeds
    ]


def test_quality_model_generalizes_and_matches_ridge_regression_on_all_rows(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(240)]
    labels_df = table(
        spark,
        "doc_id bigint, quality int",
        [*label_rows, label_rows[1], (None, 1), (9005, None)],
    )
    stats_df = compute_document_statistics(
        make_documents_df(
            spark, generate_mixed_quality_rows(range(240)) + EDGE_CASE_ROWS
        )
    )
    model = fit_quality(stats_df, labels_df)

    statistics = [
        row[1] for row in sorted(collect_tuples(stats_df.where("doc_id < 240")))
    ]
    features = model.features(np.array(statistics))
    targets = np.array(label_rows)[:, 1]
    assert features.T @ (targets - features @ model.weights) == pytest.approx(
        0.1 * model.weights, abs=1e-7
    )

    held_out_df = make_documents_df(
        spark, generate_mixed_quality_rows(range(300, 400)) + EDGE_CASE_ROWS
    )
    scores = collect_tuples(
        held_out_df.select("doc_id", model.score(text_statistics("text")))
    )
    assert len(scores) == 100 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((dict(scores)[n] >= 0.3) == (n % 4 > 0) for n in range(300, 400))
    assert [dict(scores)[n] for n in (9001, 9002, 9003)] == [0, 0, 0]


def test_quality_score_is_neutral_without_training_data(spark):
    model = fit_quality(
        compute_document_statistics(make_documents_df(spark, [])),
        table(spark, "doc_id bigint, quality int", []),
    )
    scores_df = make_documents_df(spark, [(1, "some words")]).select(
        model.score(text_statistics("text"))
    )
    assert collect_tuples(scores_df) == [(0.5,)]


def test_isotonic_regression_pools_violators_by_weight():
    assert fit_isotonic([0, 0.8, 0.4, 1], [1, 1, 3, 1]) == pytest.approx(
        [0, 0.5, 0.5, 1]
    )


def make_language_df(spark, rows):
    return table(spark, "lang string, text string", rows)


def test_identifies_languages_and_mixture_proportions(spark):
    train_rows = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(20)
    ]
    model = fit_languages(
        make_language_df(
            spark, [*train_rows, train_rows[0], (None, "xq"), ("dd", None), ("ee", "")]
        )
    )
    aa, bb, cc = (
        generate_text(99, 600, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    )
    texts = [
        aa,
        cc.upper(),
        bb[:12],
        f"{aa[:2100]} {bb[:800]}",
        f"{aa} ein",
        f"{aa} {bb} {cc}",
        "12 + 3",
    ]
    rows = collect_tuples(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).select(
            "doc_id", model.identify("text")
        )
    )
    predictions = dict(rows)

    languages = [[part.lang for part in predictions[n].mixture] for n in range(6)]
    assert languages == [
        ["aa"],
        ["cc"],
        ["bb"],
        ["aa", "bb"],
        ["aa"],
        ["cc", "bb", "aa"],
    ]
    assert [part.share for part in predictions[3].mixture] == pytest.approx(
        [0.71, 0.29], abs=0.03
    )
    assert predictions[0].score > 0.99 > predictions[3].score > 0.6
    assert [predictions[n] for n in (6, 9001, 9002, 9003)] == [("und", 0, [])] * 4
    assert (
        len(rows) == len(texts) + len(EDGE_CASE_ROWS)
        and predictions[9005].lang in LANGUAGE_SYLLABLES
    )


def test_language_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = make_documents_df(spark, [(1, "bade kilo")])
    tied_model = fit_languages(make_language_df(spark, [("y", "bade"), ("x", "bade")]))
    predictions = (
        model.identify("text")["lang"]
        for model in (tied_model, fit_languages(make_language_df(spark, [])))
    )
    assert collect_tuples(docs.select(*predictions)) == [("x", "und")]


@pytest.mark.parametrize(
    "query, truth, is_right",
    [
        (queries.toxicity_scores, "labels", "predicted = toxic"),
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, chain, query, truth, is_right):
    truth_df = spark.read.parquet(f"{chain}/{truth}.parquet")
    eval_df = query(spark, chain).where("held_out").join(truth_df, "doc_id")
    assert eval_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= 0.96
