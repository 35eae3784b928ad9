"""Predict who has an article in a project. High-probability people without one indicate coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.errors import ModelSizeError
from gapcube.models.logistic import MAX_TERMS, fit_logistic, build_vocabulary
from gapcube.scratch import materialize

# Precision of the Gaussian prior on each coefficient. Its influence decreases as the training set grows.
PRIOR_PRECISION = 10.0
TOLERANCE = 1e-7

_FEATURES_EXPR = """concat(
    array(concat_ws('=', 'gender', gender),
          concat_ws('=', 'born', floor(year_of_birth / 50)),
          concat_ws('=', 'died', floor(year_of_death / 50)),
          concat_ws('=', 'articles', floor(2 * log2(size(other_links) + 1))),
          concat_ws('=', 'countries', size(countries)),
          concat_ws('=', 'occupations', size(occupations))),
    transform(other_links, code -> 'project=' || code),
    transform(countries, id -> 'country=' || id),
    transform(occupations, id -> 'occupation=' || id))"""


def predict_article_probabilities(
    people: DataFrame, project: str, holdout_condition: str, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return ``is_holdout``, the ``has_article`` label for the project and its predicted ``probability`` per profile.

    Trains a logistic regression on the rows where the SQL predicate ``holdout_condition`` is false. The
    project's own link and the stored link count are excluded from the features to prevent target leakage.
    Each feature has its own coefficient unless there are over ``max_terms``, when they are hashed into that many buckets.
    """
    examples = materialize(
        people.withColumn("other_links", F.array_remove("sitelinks", project)).select(
            "qid",
            F.expr(f"{holdout_condition} AS is_holdout"),
            F.array_contains("sitelinks", project).alias("has_article"),
            F.expr(f"{_FEATURES_EXPR} AS terms"),
        )
    )
    train_size, positive_rate = (
        examples.filter("NOT is_holdout")
        .selectExpr("count(*)", "avg(int(has_article))")
        .first()
    )
    output_cols = ["qid", "is_holdout", "has_article"]
    if positive_rate in (None, 0, 1):
        return examples.select(
            *output_cols,
            F.lit(0.5 if positive_rate is None else positive_rate).alias("probability"),
        )
    try:
        terms = build_vocabulary(examples.filter("NOT is_holdout"), max_terms)
    except ModelSizeError:
        buckets = F.transform(
            "terms",
            lambda term: F.pmod(F.xxhash64(term), F.lit(max_terms)).cast("string"),
        )
        examples, terms = examples.withColumn("terms", F.array_distinct(buckets)), list(
            map(str, range(max_terms))
        )
    # Feature sets are nearly all unique, so skip aggregation and use one pattern per person.
    patterns = examples.filter("NOT is_holdout").selectExpr(
        "terms", "1 AS people", "int(has_article) AS successes"
    )
    return fit_logistic(
        patterns, terms, PRIOR_PRECISION / (2 * train_size), TOLERANCE
    ).probabilities(examples, output_cols)
