"""Gender gap reports by project, country, birth period and occupation.

Shares and ranks use window functions over aggregated counts, never person-level rows, so each window
partition holds only the genders, projects or decades of one group. Reports without a ``fill_id`` column
expect tables filtered to a single fill.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.model import (
    CITIZENSHIP,
    EVERYONE,
    GENDER,
    OCCUPATION,
    PROJECT,
    WITH_ARTICLE,
    CubeSpec,
)
from gapcube.operators.cube import count_people, cube
from gapcube.operators.labels import get_value_labels
from gapcube.operators.people import explode_profiles, build_profiles
from gapcube.operators.projects import with_project
from gapcube.scratch import materialize
from gapcube.sources.tables import Tables

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_gap_by_project(
    snapshot: Tables, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Compute the count and share per project and gender, and rank projects by each gender's share."""
    shares_df = (
        count_people(snapshot, PROJECT, population=WITH_ARTICLE)
        .selectExpr("*", "total / sum(total) OVER (PARTITION BY sitelink) AS share")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY gender ORDER BY share DESC) AS share_rank"
        )
    )
    return (
        with_project(
            shares_df,
            snapshot.read("wiki_project"),
            "label_text AS project_label",
            "project_type",
        )
        .join(get_value_labels(snapshot, GENDER, languages), "gender", "left")
        .select(
            "sitelink",
            "gender",
            "project_label",
            "project_type",
            "gender_label",
            "total",
            "share",
            "share_rank",
        )
    )


def compute_gap_by_country_decade(
    snapshot: Tables, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Compute each gender's count, share and running total by country and birth decade."""
    return (
        explode_profiles(
            build_profiles(snapshot, [CITIZENSHIP]).filter("year_of_birth IS NOT NULL"),
            CITIZENSHIP,
        )
        .groupBy(
            "country",
            F.expr("floor(year_of_birth / 10) * 10 AS birth_decade"),
            "gender",
        )
        .agg(F.expr("count(*) AS total"))
        .repartition("country")
        .join(get_value_labels(snapshot, CITIZENSHIP, languages), "country", "left")
        .selectExpr(
            "country",
            "birth_decade",
            "gender",
            "country_label",
            "total",
            "total / sum(total) OVER (PARTITION BY country, birth_decade) AS share",
            "sum(total) OVER (PARTITION BY country, gender ORDER BY birth_decade) AS running_total",
        )
    )


def get_top_occupations(
    snapshot: Tables, places: int = 10, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Return the top ``places`` occupations per country and gender, with their share of all people in that group.

    The (country, gender) subtotal is computed in the same pass. It is at least as large as any
    occupation's count, so it sorts first, at ``place`` 0, and serves as the denominator. Spark applies
    the top-N limit before the shuffle.
    """
    spec = CubeSpec((CITIZENSHIP, OCCUPATION), (EVERYONE,), thresholds={})
    partition_clause = "PARTITION BY country, gender"
    return (
        cube(snapshot, spec, [(CITIZENSHIP,), (CITIZENSHIP, OCCUPATION)])
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY total DESC, occupation NULLS FIRST) AS position",
        )
        .filter(f"position <= {places + 1:d}")
        .selectExpr(
            "*",
            "position - 1 AS place",
            f"total / max(total) OVER ({partition_clause}) AS share",
        )
        .filter("place > 0")
        .join(get_value_labels(snapshot, OCCUPATION, languages), "occupation", "left")
        .select(
            "country",
            "gender",
            "place",
            "occupation",
            "occupation_label",
            "total",
            "share",
        )
    )


def compute_article_weighted_shares(tables: Tables) -> DataFrame:
    """Compute each gender's share of people with articles and its share of articles, per fill and country.

    The exact median is computed from a histogram of article counts, so no group's rows are held in memory.
    """
    country_window = "OVER (PARTITION BY fill_id, country)"
    return (
        explode_profiles(
            build_profiles(tables, [CITIZENSHIP]).filter(WITH_ARTICLE.condition),
            CITIZENSHIP,
        )
        .groupBy("fill_id", "country", "gender", "sitelink_count")
        .agg(F.expr("count(*) AS people"))
        .groupBy("fill_id", "country", "gender")
        .agg(
            F.expr("sum(people) AS people"),
            F.expr("sum(people * sitelink_count) AS articles"),
            F.expr("percentile(sitelink_count, 0.5, people) AS median_articles"),
        )
        .selectExpr(
            "fill_id",
            "country",
            "gender",
            "people",
            "articles",
            f"people / sum(people) {country_window} AS people_share",
            f"articles / sum(articles) {country_window} AS article_share",
            "median_articles",
        )
    )


def compute_adjusted_gap(snapshot: Tables) -> DataFrame:
    """Compare each project's observed gender counts with those expected from its occupations and birth centuries.

    This uses indirect standardisation. People are pre-aggregated by stratum and project, so the rates
    are joined to counts and a large stratum does not skew the join.
    """
    stratum_cols = ["first_occupation", "century"]
    counts_df = materialize(
        explode_profiles(build_profiles(snapshot, [PROJECT, OCCUPATION]))
        .selectExpr(
            "array_min(occupations) AS first_occupation",
            "floor(year_of_birth / 100) AS century",
            "gender",
            # The appended null produces the stratum subtotal, which includes people without any article.
            "explode(array_append(sitelinks, NULL)) AS sitelink",
        )
        .groupBy(*stratum_cols, "gender", "sitelink")
        .agg(F.expr("count(*) AS people"))
        .select(
            F.struct(*stratum_cols).alias("stratum"), "gender", "sitelink", "people"
        )
    )
    rates_df = counts_df.filter("sitelink IS NULL").selectExpr(
        "stratum", "gender", "people / sum(people) OVER (PARTITION BY stratum) AS rate"
    )
    return (
        counts_df.filter("sitelink IS NOT NULL")
        .withColumnRenamed("gender", "own_gender")
        .join(rates_df, "stratum")
        .groupBy("sitelink", "gender")
        .agg(
            F.expr("sum(IF(own_gender = gender, people, 0)) AS observed"),
            F.expr("sum(people * rate) AS expected"),
        )
        .selectExpr("*", "observed / expected AS ratio")
    )


def compute_share_intervals(snapshot: Tables, z: float = Z_95) -> DataFrame:
    """Compute each gender's share and Wilson score interval per project, and compare with its share of all articles.

    ``standing`` is 'above' or 'below' only if the entire interval is, so sampling noise in a small project
    is not reported as a gap. Genders with a zero count in a project are included, since that may be a real gap.
    """
    counts_df = materialize(count_people(snapshot, PROJECT, population=WITH_ARTICLE))
    gender_totals_df = counts_df.groupBy("gender").agg(F.sum("total").alias("overall"))
    genders_subquery = gender_totals_df.agg(
        F.collect_list(F.struct("gender", "overall"))
    ).scalar()
    total = F.coalesce(F.try_element_at("totals", "gender"), F.lit(0))
    project_size = F.col("size")
    lower_bound, upper_bound = _wilson_interval(total, project_size, z)
    standing_expr = """CASE WHEN share_low > overall_share THEN 'above'
                       WHEN share_high < overall_share THEN 'below' ELSE 'within' END"""
    return (
        counts_df.groupBy("sitelink")
        .agg(
            F.expr("map_from_entries(collect_list(struct(gender, total))) AS totals"),
            F.sum("total").alias("size"),
        )
        .withColumns(
            {
                "genders": genders_subquery,
                "articles": counts_df.agg(F.sum("total")).scalar(),
            }
        )
        .select("*", F.inline("genders"))
        .select(
            "sitelink",
            "gender",
            total.alias("total"),
            (total / project_size).alias("share"),
            lower_bound.alias("share_low"),
            upper_bound.alias("share_high"),
            F.expr("overall / articles AS overall_share"),
        )
        .withColumn("standing", F.expr(standing_expr))
    )


def _wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds. A proportion of 0 or 1 gets a bound of exactly 0 or 1."""
    centre = successes + z * z / 2
    denominator = trials + z * z
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    lower_bound = F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper_bound = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / denominator
    )
    return lower_bound, upper_bound


def compute_segregation_index(snapshot: Tables) -> DataFrame:
    """Compute the occupational index of dissimilarity between each gender and all other genders, per country.

    The index is the share of the gender's ``holdings`` (person-occupation pairs) that would have to change
    occupation for the two distributions to match. It equals the sum of the positive share differences, which
    only occur where the gender has a non-zero count, so no cross join of genders and occupations is needed.
    The index is null if the country has no other genders.
    """
    cells_df = materialize(count_people(snapshot, CITIZENSHIP, OCCUPATION))
    gender_totals_df = cells_df.groupBy("country", "gender").agg(
        F.sum("total").alias("holdings")
    )
    gender_totals_df = gender_totals_df.selectExpr(
        "*", "sum(holdings) OVER (PARTITION BY country) - holdings AS other_holdings"
    )
    return (
        cells_df.selectExpr(
            "*", "sum(total) OVER (PARTITION BY occupation, country) - total AS others"
        )
        .join(gender_totals_df, ["country", "gender"])
        .selectExpr(
            "*", "total / holdings - try_divide(others, other_holdings) AS excess"
        )
        .groupBy("country", "gender", "holdings", "other_holdings")
        .agg(F.expr("sum(IF(excess < 0, 0, excess)) AS dissimilarity"))
    )
