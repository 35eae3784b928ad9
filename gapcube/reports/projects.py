"""Reports on project overlap and on people missing from each project. Both expect tables filtered to a single fill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.model import PROJECT
from gapcube.operators.cooccurrence import count_cooccurrences
from gapcube.operators.keyed import union_by_name
from gapcube.operators.labels import with_label
from gapcube.operators.people import explode_profiles, build_profiles
from gapcube.scratch import materialize
from gapcube.sources.tables import Tables


def compute_overlap(snapshot: Tables) -> DataFrame:
    """Compute the number of shared people and the Jaccard index per gender and project pair."""
    pairs_df = count_cooccurrences(
        explode_profiles(build_profiles(snapshot, [PROJECT])),
        "sitelinks",
        group="gender",
    )
    pairs_df = materialize(
        pairs_df.selectExpr(
            "group AS gender", "item_a", "item_b", "bigint(together) AS together"
        )
    )
    project_sizes_df = pairs_df.filter("item_a = item_b")
    return (
        pairs_df.filter("item_a != item_b")
        .join(
            project_sizes_df.selectExpr("gender", "item_a", "together AS size_a"),
            ["gender", "item_a"],
        )
        .join(
            project_sizes_df.selectExpr(
                "gender", "item_a AS item_b", "together AS size_b"
            ),
            ["gender", "item_b"],
        )
        .selectExpr(
            "gender",
            "item_a AS sitelink_a",
            "item_b AS sitelink_b",
            "together AS shared_people",
            "together / (size_a + size_b - together) AS jaccard",
        )
    )


def build_worklists(
    snapshot: Tables, project_type: str, places: int = 20, lang: str = "en"
) -> DataFrame:
    """Return the top ``places`` missing people by article count, per gender and project of the given type.

    A cross join of people and projects would multiply the data by the number of projects. Instead,
    aggregated counts determine exactly which tiers (people with the same gender and link count) can reach
    each project's top N, and a person is paired only with the projects that need their tier.
    """
    candidates_df = materialize(
        explode_profiles(build_profiles(snapshot, [PROJECT]))
        .filter("size(sitelinks) > 0")
        .selectExpr("gender", "bigint(size(sitelinks)) AS links", "qid", "sitelinks")
    )
    projects = snapshot.read("wiki_project").filter(
        F.col("project_type") == project_type
    )
    top_candidates_df = materialize(
        candidates_df.join(
            materialize(_find_required_tiers(candidates_df, projects, places)),
            ["gender", "links"],
        )
        # Large tiers have few links and so few distinct sitelink sets. Only the first N people per set can qualify.
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY gender, sitelinks ORDER BY qid) AS among_equals",
        )
        .filter(f"among_equals <= {places:d}")
        .selectExpr(
            "explode(array_except(codes, sitelinks)) AS code", "gender", "links", "qid"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY code, gender ORDER BY links DESC, qid) AS place",
        )
        .filter(f"place <= {places:d}")
    )
    labelled_df = with_label(top_candidates_df, snapshot.read("entity_label"), lang)
    return labelled_df.selectExpr(
        "code", "gender", "place", "qid", "links", "label_text AS person_label"
    )


def _find_required_tiers(
    candidates_df: DataFrame, projects: DataFrame, places: int
) -> DataFrame:
    """Return, per tier, the project ``codes`` that are missing someone in it and have too few higher-tier candidates."""
    tier_cols = ["gender", "links"]
    codes_subquery = projects.agg(F.collect_set("code")).scalar()
    tier_sizes_df = (
        candidates_df.groupBy(*tier_cols).count().withColumn("codes", codes_subquery)
    )
    tier_totals_df = tier_sizes_df.selectExpr(
        *tier_cols, "explode(codes) AS code", "count AS lacking"
    )
    covered_df = candidates_df.selectExpr(
        *tier_cols, "explode(sitelinks) AS code", "-1L AS lacking"
    )
    return (
        union_by_name([tier_totals_df, covered_df])
        .groupBy("code", *tier_cols)
        .agg(F.sum("lacking").alias("lacking"))
        .filter("lacking > 0")
        .selectExpr(
            "*",
            "sum(lacking) OVER (PARTITION BY code, gender ORDER BY links DESC) - lacking AS above",
        )
        .filter(f"above < {places:d}")
        .groupBy(*tier_cols)
        .agg(F.collect_list("code").alias("codes"))
    )
