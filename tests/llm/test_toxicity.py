"""Tests for the toxicity classifier. The insults in the test data are synthetic or mild."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gapcube.errors import ModelSizeError
from gapcube.llm import toxicity
from gapcube.llm.queries import toxicity_scores
from gapcube.llm.toxicity import fit_calibrator, fit_toxicity, fit_lexicon
from gapcube.llm.toxicity_features import SEED_WORDS, Lexicon, features
from gapcube.session import create_small_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted

INSULTS = ["snorgle", "dribbet", "quoxit"]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def example(rng: random.Random, is_toxic: bool) -> str:
    words = random_text(rng, rng.randint(5, 80)).split() + rng.choices(
        INSULTS, k=2 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [(i, example(rng, i % 4 == 0)) for i in range(500)] + edge_case_rows()
    labels = [(i, int(i % 4 == 0)) for i in range(500)] + [
        (0, 0),
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), make_labels_df(spark, labels), max_rows=400
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["idiot", "snorg -"]), np.array([[0.9, 0.6], [0.0, 0.0]])
    )
    texts = pa.array(["YOU utter 1d10t, snorgles!", "", "idiot", "you idiot"])
    actual = features(texts, lexicon, np.array([0, 0, 0, 1]))
    assert actual["density_0.5"].tolist() == [0.5, 0, 1, 0] and actual[
        "density_0.8"
    ].tolist() == [0.25, 0, 1, 0]
    assert actual["strongest_2"].tolist() == [1.5, 0, 0.9, 0] and actual[
        "aimed"
    ].tolist() == [0.45, 0, 0, 0]
    assert [
        actual[name][0]
        for name in ("second_person", "shouted", "disguised", "disguised_terms")
    ] == [0.25] * 4
    assert (actual["capitals"][0], actual["exclamations"][0]) == (3 / 18, 1 / 26)


def test_lexicon_matches_reference_counts_and_is_never_truncated(spark, monkeypatch):
    rng = random.Random(15)
    rows = [(example(rng, i % 3 == 0), float(i % 3 == 0), i % 5) for i in range(200)]
    rare_words = list(map("a".join, product("bcdfghjkl", repeat=5)))
    rows += [(" ".join(rare_words * 2), 1.0, fold) for fold in (1, 2)]
    term_counts = {(label, fold): Counter() for label in (0, 1) for fold in range(5)}
    for text, label, fold in rows:
        terms = Counter(
            term for word in text.split() for term in (word, f"{word[:5]} -")
        )
        term_counts[label, fold].update(
            {term: min(count, 3) for term, count in terms.items()}
        )
    expected = {}
    for held_out_fold in range(6):
        train_folds = [fold for fold in range(5) if fold != held_out_fold]
        clean_counts, toxic_counts = (
            sum((term_counts[label, fold] for fold in train_folds), Counter())
            for label in (0, 1)
        )
        for term, count in (toxic_counts + Counter(SEED_WORDS * 10)).items():
            if (
                count > 3
                and (strength := count / (count + 2 * clean_counts[term] + 3)) >= 0.3
            ):
                expected.setdefault(term, [0.0] * 6)[held_out_fold] = strength
    examples_df = create_small_df(spark, rows, "text string, label double, fold int")
    lexicon = fit_lexicon(examples_df)
    assert dict(
        zip(lexicon.terms.to_pylist(), lexicon.strengths.T.tolist())
    ) == expected and set(rare_words) < set(expected)
    monkeypatch.setattr(toxicity, "MAX_LEXICON_TERMS", len(expected) - 1)
    with pytest.raises(ModelSizeError):
        fit_lexicon(examples_df)


def test_calibrator_matches_isotonic_regression_max_min_formula(spark):
    rng = random.Random(16)
    probabilities = [i / 12 for i in range(12)]
    rows = [(p, float(rng.random() < p), rng.randrange(5)) for p in probabilities * 9]

    def weighted_mean(low: float, high: float) -> float:
        labels, weights = zip(
            *(
                (label, 1 if fold == 0 else 0.25)
                for p, label, fold in rows
                if low <= p <= high
            )
        )
        return np.average(labels, weights=weights)

    expected = [
        max(
            min(weighted_mean(low, high) for high in probabilities[i:])
            for low in probabilities[: i + 1]
        )
        for i in range(12)
    ]
    calibrator = fit_calibrator(
        create_small_df(
            spark, rows, "probability double, label double, fold int"
        ).repartition(3)
    )
    assert (
        list(map(calibrator.predict, probabilities)) == pytest.approx(expected)
        and len(set(expected)) < 12
    )


def test_detects_obfuscated_learned_terms_and_keeps_edge_case_rows(spark, model):
    rng = random.Random(13)
    toxic_rows = [
        (1, example(rng, True)),
        (2, f"{random_text(rng, 20)} SN0RGL3 d.r.i.b.b.e.t quoooxit!"),
    ]
    clean_rows = [(3, example(rng, False)), *edge_case_rows()]
    docs = documents(spark, toxic_rows + clean_rows)
    scores = collect_sorted(model.score(docs))
    assert len(scores) == len(toxic_rows + clean_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001]
    filtered_df = model.drop_toxic(docs, 0.7)
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean_rows)
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    assert collect_sorted(
        fit_toxicity(docs, make_labels_df(spark, labels)).score(docs)
    ) == [(1, score), (2, score)]


def test_held_out_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = dict(read_table_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in labels.items()
    ]
    make_labels_df(spark, corrupted_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    scores_pdf = toxicity_scores(spark, str(tmp_path)).toPandas()
    eval_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.doc_id.isin(labels)]
    y_true = eval_pdf.doc_id.map(labels)
    assert (
        set(eval_pdf.doc_id) == held_out_ids
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    assert (
        y_true[eval_pdf.predicted == 1].mean() >= 0.95
        and eval_pdf.predicted[y_true == 1].mean() >= 0.85
    )
    assert (
        (eval_pdf.score - y_true) ** 2
    ).mean() < 0.02 and eval_pdf.score.mean() == pytest.approx(y_true.mean(), abs=0.02)
