"""Evaluate the models on holdout data or against reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from gapcube import TableFolder
from gapcube.errors import ConvergenceError, ModelSizeError
from gapcube.models import presence
from gapcube.models.clusters import cluster_profiles
from gapcube.models.logistic import fit_logistic, build_vocabulary
from gapcube.models.recommend import recommend, with_holdout_link
from gapcube.operators.cooccurrence import count_cooccurrences
from gapcube.operators.people import build_profiles
from gapcube.queries import models
from gapcube.queries.shared_sql import LATEST
from gapcube.queries.snapshots_sql import READ_LATEST_SNAPSHOT
from gapcube.session import create_small_df
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_fill_row, collect_sorted, run_sql, sql_rows


def get_latest_value_sets(column: str, folder: str) -> dict[int, list]:
    agg_expr = f"list(DISTINCT {column} ORDER BY {column})"
    sql = f"SELECT human_id, {agg_expr} FROM human_{column} WHERE fill_id = {LATEST} GROUP BY 1"
    return dict(sql_rows(sql, folder))


def held_out_auc(predictions: pd.DataFrame) -> float:
    """Return the ROC AUC on the holdout set, counting ties as half."""
    holdout = predictions[predictions.is_holdout]
    ranks = holdout.probability.rank()
    num_positives = holdout.has_article.sum()
    return (ranks[holdout.has_article].mean() - (num_positives + 1) / 2) / (
        len(holdout) - num_positives
    )


@pytest.mark.parametrize("block_items", [3, 512])
def test_cooccurrences_match_brute_force_pair_counts(spark, block_items):
    rng = random.Random(2)
    items = ["", "a", "B", "b", "b ", "é", "～", "\U0001f600", "z", "10"]
    rows = [
        (
            rng.randrange(3),
            rng.sample(items, rng.randrange(len(items) + 1)),
            rng.randrange(1, 4),
        )
        for _ in range(80)
    ]
    expected = Counter()
    for group, members, weight in rows:
        for pair in combinations_with_replacement(sorted(members), 2):
            expected[group, *pair] += weight
    df = create_small_df(
        spark, rows, "g int, members array<string>, w int"
    ).repartition(3)
    actual = collect_sorted(count_cooccurrences(df, "members", "g", "w", block_items))
    assert actual == sorted((*key, count) for key, count in expected.items())


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_adjusted_odds_minimize_regularized_loss(spark, request, tables):
    folder = request.getfixturevalue(tables)
    people = [
        p
        for p in run_sql(READ_LATEST_SNAPSHOT, folder).to_pylist()
        if None not in (p["gender"], p["sitelink_count"])
    ]
    baseline_gender = Counter(person["gender"] for person in people).most_common(1)[0][
        0
    ]

    def extract_terms(person: dict) -> set:
        century = (
            []
            if person["year_of_birth"] is None
            else [("century", person["year_of_birth"] // 100 * 100)]
        )
        terms = {
            ("intercept", 0),
            ("gender", person["gender"]),
            *century,
            *(("country", c) for c in person["countries"]),
        }
        return terms - {("gender", baseline_gender)}

    term_sets = list(map(extract_terms, people))
    odds_rows = collect_sorted(models.adjusted_gender_odds(spark, folder))
    assert [row[:2] for row in odds_rows] == sorted(set().union(*term_sets))
    design_matrix = np.array(
        [[row[:2] in term_set for row in odds_rows] for term_set in term_sets], float
    )
    assert design_matrix.sum(axis=0).tolist() == [row[2] for row in odds_rows]
    coefficients = np.log([row[3] for row in odds_rows])
    residuals = 1 / (1 + np.exp(-design_matrix @ coefficients)) - [
        person["sitelink_count"] > 0 for person in people
    ]
    gradient = design_matrix.T @ residuals / len(people) + 0.001 * coefficients * [
        row[0] != "intercept" for row in odds_rows
    ]
    # A solver that compares losses in double precision cannot resolve gradients below about 1e-8.
    assert np.abs(gradient).max() < 1e-7


def test_logistic_fit_converges_to_known_optimum_or_raises(spark):
    rows = [([], 50, 10), (["a"], 30, 20), (["b"], 12, 6)]
    patterns_df = create_small_df(
        spark, rows, "terms array<string>, people bigint, successes bigint"
    )
    model = fit_logistic(patterns_df, ["a", "b"], ridge=0, tolerance=1e-12)
    assert np.exp([model.intercept, *model.coefficients.values()]) == pytest.approx(
        [1 / 4, 8, 4]
    )
    assert dict(
        collect_sorted(model.probabilities(patterns_df, ["people"]))
    ) == pytest.approx({50: 1 / 5, 30: 2 / 3, 12: 1 / 2})
    assert build_vocabulary(patterns_df, max_terms=2) == ["a", "b"]
    with pytest.raises(ModelSizeError):
        build_vocabulary(patterns_df, max_terms=1)
    assert np.exp(
        fit_logistic(patterns_df, [], ridge=0, tolerance=1e-12).intercept
    ) == pytest.approx(36 / 56)
    with pytest.raises(ConvergenceError):
        fit_logistic(
            patterns_df, ["a", "b"], ridge=0, tolerance=1e-12, max_iterations=2
        )


def test_article_presence_converges_at_default_tolerance(spark, small_dir, monkeypatch):
    default_predictions = collect_sorted(
        models.predict_article_presence(spark, small_dir), "qid", "probability"
    )
    monkeypatch.setattr(presence, "TOLERANCE", 1e-13)
    strict_predictions = collect_sorted(
        models.predict_article_presence(spark, small_dir), "qid", "probability"
    )
    assert dict(default_predictions) == pytest.approx(
        dict(strict_predictions), abs=1e-3
    )


def test_article_presence_meets_holdout_auc_threshold(spark, medium_dir):
    predictions = models.predict_article_presence(spark, medium_dir).toPandas()
    links_by_person = get_latest_value_sets("sitelink", medium_dir)
    assert predictions.has_article.tolist() == [
        "velanwiki" in links_by_person.get(qid, []) for qid in predictions.qid
    ]
    assert (
        predictions.probability.between(0, 1).all()
        and (predictions.is_holdout == (predictions.qid % 5 == 0)).all()
    )
    assert predictions.is_holdout.sum() >= 400 and held_out_auc(predictions) >= 0.75


def test_model_size_is_capped_and_coefficients_are_not_inlined_in_plan(
    spark, medium_dir, monkeypatch, capsys
):
    fitted_models = []
    monkeypatch.setattr(
        presence,
        "fit_logistic",
        lambda *args: fitted_models.append(fit_logistic(*args)) or fitted_models[0],
    )
    profiles_df = build_profiles(TableFolder(spark, medium_dir).latest())
    predictions_df = presence.predict_article_probabilities(
        profiles_df, "velanwiki", "qid % 5 = 0", max_terms=256
    )
    predictions_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(fitted_models[0].coefficients) == 256
        and "BroadcastHashJoin [term" in plan
        and "LocalTableScan" not in plan
    )
    assert (
        predictions_df.count() == profiles_df.count()
        and held_out_auc(predictions_df.toPandas()) >= 0.7
    )


def test_birth_year_imputation_beats_median_baseline_on_holdout(spark, medium_dir):
    predictions = models.impute_birth_year(spark, medium_dir).toPandas()
    train, holdout = (
        predictions[predictions.split_name == name] for name in ("train", "holdout")
    )
    baseline_error = (
        (holdout.year_of_birth - train.year_of_birth.median()).abs().median()
    )
    assert (
        len(holdout) >= 300
        and (holdout.year_of_birth - holdout.predicted_year).abs().median()
        <= 0.45 * baseline_error
    )


def _without_held_out_articles(rows: dict) -> dict:
    links = [
        row for row in rows["human_sitelink"] if row[1] % 5 or row[2] != "velanwiki"
    ]
    return {
        "human_sitelink": links,
        "human": [(*row[:-1], 77) for row in rows["human"]],
    }


def _without_held_out_years(rows: dict) -> dict:
    return {
        "human": [
            (fill_id, qid, gender, 1234 if qid % 5 == 0 else birth_year, *rest)
            for fill_id, qid, gender, birth_year, *rest in rows["human"]
        ]
    }


@pytest.mark.parametrize(
    ("query", "column", "conceal"),
    [
        (models.predict_article_presence, "probability", _without_held_out_articles),
        (models.impute_birth_year, "predicted_year", _without_held_out_years),
    ],
)
def test_predictions_cover_all_people_without_holdout_label_leakage(
    spark, odd_dir, make_tables, query, column, conceal
):
    masked_dir = make_tables(
        **(generate_edge_case_tables() | conceal(generate_edge_case_tables()))
    ).folder
    original_rows, masked_rows = (
        collect_sorted(query(spark, folder), "qid", column)
        for folder in (odd_dir, masked_dir)
    )
    assert [row[:1] for row in original_rows] == sql_rows(
        f"SELECT qid FROM human WHERE fill_id = {LATEST}", odd_dir
    )
    assert np.isfinite([value for _, value in original_rows]).all()
    assert dict(masked_rows) == pytest.approx(dict(original_rows), abs=1e-9)


def test_recommendations_beat_popularity_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    links_by_person = get_latest_value_sets("sitelink", folder)
    holdout_links = {
        person: links.pop(person % len(links))
        for person, links in links_by_person.items()
        if len(links) > 1 and person % 5 == 0
    }
    counts = Counter(code for links in links_by_person.values() for code in links)
    popular_codes = sorted(counts, key=lambda code: (-counts[code], code))
    baseline_hits = sum(
        code
        in [
            candidate
            for candidate in popular_codes
            if candidate not in links_by_person[person]
        ][:5]
        for person, code in holdout_links.items()
    )
    recommendations = defaultdict(list)
    for person, *recommendation in collect_sorted(
        models.recommend_projects(spark, folder)
    ):
        recommendations[person].append(recommendation)
    for person, links in links_by_person.items():
        ranks, codes, scores, hits = zip(*recommendations[person])
        assert ranks == (1, 2, 3, 4, 5) and len(set(codes) - set(links)) == 5
        assert list(scores) == sorted(scores, reverse=True)
        assert hits == tuple(code == holdout_links.get(person) for code in codes)
    assert (
        len(holdout_links) >= 1000
        and sum(hit for top_k in recommendations.values() for *_, hit in top_k)
        > 1.04 * baseline_hits
    )


@pytest.mark.parametrize("block_entries", [50, 1 << 20])
def test_recommendations_match_reference_random_walk(spark, odd_dir, block_entries):
    people_df = with_holdout_link(
        TableFolder(spark, odd_dir).latest().read("human_sitelink"), "human_id % 5 = 0"
    )
    rows = collect_sorted(people_df)
    edge_weights = defaultdict(Counter)
    popularity = Counter()
    for _, links, _ in rows:
        weight = Fraction(1, max(len(links) - 1, 1))
        for link in links:
            popularity[link] += weight
            edge_weights[link].update(
                {other: weight for other in links if other != link}
            )

    def transition_probability(source: str, target: str) -> Fraction:
        return (
            edge_weights[source][target] + 20 * popularity[target] / popularity.total()
        ) / (edge_weights[source].total() + 20)

    expected = []
    for person, links, holdout_link in rows:
        scores = [
            (
                -sum(transition_probability(link, code) for link in links) / len(links),
                code,
            )
            for code in popularity.keys() - set(links)
        ]
        top_k = enumerate(sorted(scores)[:5], start=1)
        expected += [
            (person, rank, code, pytest.approx(float(-score)), code == holdout_link)
            for rank, (score, code) in top_k
        ]
    assert collect_sorted(recommend(people_df, block_entries=block_entries)) == expected


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_clustering_converges_and_is_deterministic(spark, request, tables):
    folder = request.getfixturevalue(tables)
    countries_by_person = get_latest_value_sets("country", folder)
    rows = [
        (code, person, country)
        for person, links in get_latest_value_sets("sitelink", folder).items()
        for code in links
        for country in countries_by_person.get(person, [])
    ]
    members = pd.DataFrame(rows, columns=["sitelink", "person", "country"])
    people_counts = (
        members.groupby("sitelink").person.nunique().loc[lambda counts: counts >= 10]
    )
    shares = pd.crosstab(members.sitelink, members.country, normalize="index").loc[
        people_counts.index
    ]
    clusters, rerun_clusters = (
        models.cluster_projects(spark, folder)
        .toPandas()
        .set_index("sitelink")
        .sort_index()
        for _ in range(2)
    )
    assert (
        clusters.people.to_dict() == people_counts.to_dict()
        and clusters.cluster_name.equals(rerun_clusters.cluster_name)
    )
    centroids = shares.groupby(clusters.cluster_name).mean()
    assert len(centroids) == min(8, len(shares.drop_duplicates()))
    assert all(
        name == min(codes)
        for name, codes in clusters.groupby("cluster_name").groups.items()
    )
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clusters.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


def test_identical_profiles_share_cluster_when_k_exceeds_distinct_profiles(spark):
    projects_df = spark.sql(
        "SELECT * FROM VALUES ('b', 10L, map(1L, 1D)), ('a', 30L, map(1L, 1D)), ('c', 10L, map(2L, 1D)) "
        "AS projects (sitelink, people, shares)"
    )
    assert collect_sorted(cluster_profiles(projects_df, 8)) == [
        ("a", 30, "a", 0),
        ("b", 10, "a", 0),
        ("c", 10, "c", 0),
    ]


def test_models_handle_insufficient_training_data(spark, make_tables):
    folder = make_tables(
        fills=[make_fill_row(1, "2024-01-01", active=True)],
        human=[(1, 5, 701, None, None, 1)],
    ).folder
    assert collect_sorted(models.predict_article_presence(spark, folder)) == [
        (5, True, False, 0.5)
    ]
    assert collect_sorted(models.impute_birth_year(spark, folder)) == [
        (5, "missing", None, 1950)
    ]
    for query in (
        models.adjusted_gender_odds,
        models.forecast_gender_share,
        models.recommend_projects,
        models.cluster_projects,
    ):
        assert query(spark, folder).collect() == []


def test_high_dimensional_model_converges_in_few_iterations(spark):
    rng = np.random.default_rng(5)
    num_rows = 30_000
    ridge = 1e-6
    common_terms = rng.integers(20, size=num_rows)
    # Two nearly collinear groups of common terms, plus thousands of rare terms.
    term_ids = np.c_[
        common_terms,
        20 + (common_terms + (rng.random(num_rows) < 0.05)) % 20,
        40 + rng.integers(6000, size=num_rows),
    ]
    successes = rng.binomial(
        3, 1 / (1 + np.exp(-rng.normal(size=6040)[term_ids].sum(axis=1) / 2))
    )
    rows = [
        (list(map(str, terms)), 3, count)
        for terms, count in zip(term_ids.tolist(), successes.tolist())
    ]
    patterns_df = create_small_df(
        spark, rows, "terms array<string>, people bigint, successes bigint"
    ).repartition(3)
    model = fit_logistic(
        patterns_df, list(map(str, range(6040))), ridge, tolerance=1e-9
    )
    coefficients = np.array(list(model.coefficients.values()))
    residuals = (
        1 / (1 + np.exp(-model.intercept - coefficients[term_ids].sum(axis=1)))
        - successes / 3
    ) / num_rows
    gradient = (
        np.bincount(term_ids.ravel(), residuals.repeat(3), 6040)
        + 2 * ridge * coefficients
    )
    assert (
        max(np.abs(gradient).max(), abs(residuals.sum())) < 1e-6
        and model.iterations <= 30
    )
