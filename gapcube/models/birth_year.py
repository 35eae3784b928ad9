"""Estimate birth years using stratified medians.

Death year is by far the strongest predictor, and a few recorded years are extreme outliers. The model
therefore uses medians: of the age at death when the death year is known, and of the birth year otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.scratch import materialize

# Minimum number of training examples needed to use a stratum's median. The coarsest level is exempt.
MIN_SUPPORT = 30

# Fallbacks used when there are no applicable training examples.
DEFAULT_LIFESPAN = 70
DEFAULT_BIRTH_YEAR = 1950

_DEATH_YEAR_BUCKET = "floor(year_of_death / 50)"
_SITELINK_COUNT_BUCKET = "floor(log2(size(sitelinks) + 1))"

# Strata from coarsest to finest. People with and without a death year never share a stratum.
_STRATA = (
    "year_of_death IS NULL",
    _DEATH_YEAR_BUCKET,
    f"{_DEATH_YEAR_BUCKET}, gender",
    f"{_DEATH_YEAR_BUCKET}, gender, {_SITELINK_COUNT_BUCKET}",
)


def predict_birth_years(profiles_df: DataFrame, holdout_condition: str) -> DataFrame:
    """Return ``split_name``, ``year_of_birth`` and ``predicted_year`` for every profile with sitelinks.

    The split is 'missing' if the birth year is null, 'holdout' if the SQL predicate ``holdout_condition`` is true,
    and 'train' otherwise. Each prediction uses the median of the person's finest stratum that has enough support.
    """
    split_expr = f"CASE WHEN year_of_birth IS NULL THEN 'missing' WHEN {holdout_condition} THEN 'holdout' ELSE 'train' END"
    strata_expr = ", ".join(
        f"string(struct({level}, {columns}))" for level, columns in enumerate(_STRATA)
    )
    examples_df = materialize(
        profiles_df.selectExpr(
            "qid",
            f"{split_expr} AS split_name",
            "year_of_birth",
            "year_of_death",
            f"array({strata_expr}) AS strata",
        )
    )
    base_year_expr = "coalesce(bigint(year_of_death), 0)"
    histogram_df = examples_df.groupBy(
        "strata",
        F.expr(
            f"IF(split_name = 'train', year_of_birth - {base_year_expr}, NULL) AS offset"
        ),
    ).count()
    levels_df = histogram_df.selectExpr("*", "posexplode(strata) AS (level, stratum)")
    medians_df = (
        levels_df.filter("offset IS NOT NULL")
        .groupBy("level", "stratum")
        .agg(
            F.expr("percentile(offset, 0.5, count) AS median"),
            F.sum("count").alias("support"),
        )
        .filter(f"level = 0 OR support >= {MIN_SUPPORT}")
    )
    finest_medians_df = materialize(
        levels_df.join(medians_df, ["level", "stratum"])
        .groupBy("strata")
        .agg(F.max_by("median", "level").alias("median"))
    )
    fallback_expr = (
        f"coalesce(bigint(year_of_death) - {DEFAULT_LIFESPAN}, {DEFAULT_BIRTH_YEAR})"
    )
    return examples_df.join(finest_medians_df, "strata", "left").selectExpr(
        "qid",
        "split_name",
        "year_of_birth",
        f"coalesce({base_year_expr} + median, {fallback_expr}) AS predicted_year",
    )
