"""Estimate the effect of gender on the odds of having an article, controlling for birth century and citizenship."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.models.logistic import fit_logistic, build_vocabulary
from gapcube.scratch import materialize
from gapcube.session import create_small_df

RIDGE_PENALTY = 0.0005
INTERCEPT = "intercept"

# The coefficients themselves are reported, so fit until the loss converges to double precision.
TOLERANCE = 1e-14

_RESULT_SCHEMA = "term_kind string, term_value bigint, people bigint, odds_ratio double"


def adjusted_odds_ratios(people: DataFrame, ridge: float = RIDGE_PENALTY) -> DataFrame:
    """Return the baseline odds and the odds ratio of each gender, century and country, from profiles with countries.

    The most frequent gender is the reference category and has no term. Returns no rows unless the input has
    people both with and without an article. Only per-term values are collected to the driver.
    """
    patterns = materialize(
        people.filter("gender IS NOT NULL AND sitelink_count IS NOT NULL")
        .groupBy(
            "gender", F.expr("floor(year_of_birth / 100) * 100 AS century"), "countries"
        )
        .agg(
            F.expr("count(*) AS people"),
            F.expr("count_if(sitelink_count > 0) AS successes"),
        )
        .selectExpr(
            """concat(array_compact(array('gender=' || gender, 'century=' || century)),
                      transform(countries, country -> 'country=' || country)) AS terms""",
            "people",
            "successes",
        )
    )
    vocabulary = build_vocabulary(patterns)
    exploded = patterns.selectExpr(
        f"explode(array_append(terms, '{INTERCEPT}')) AS term", "people", "successes"
    )
    counts = {
        term: (total, successes)
        for term, total, successes in exploded.groupBy("term").sum().collect()
    }
    num_people, num_with_article = counts.get(INTERCEPT, (0, 0))
    if not 0 < num_with_article < num_people:
        return create_small_df(people.sparkSession, [], _RESULT_SCHEMA)
    gender_terms = [term for term in counts if term.startswith("gender=")]
    reference_term = min(
        gender_terms, key=lambda term: (-counts[term][0], _parse_term(term))
    )
    terms = [term for term in vocabulary if term != reference_term]
    model = fit_logistic(patterns, terms, ridge, TOLERANCE)
    coefficients = {INTERCEPT: model.intercept} | model.coefficients
    rows = [
        (*_parse_term(term), counts[term][0], math.exp(value))
        for term, value in coefficients.items()
    ]
    return create_small_df(people.sparkSession, rows, _RESULT_SCHEMA)


def _parse_term(term: str) -> tuple[str, int]:
    kind, _, value = term.partition("=")
    return kind, int(value or 0)
