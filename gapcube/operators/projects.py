"""Matching project codes against the project list."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.errors import IntegrityError
from gapcube.operators.keyed import first_per_key


class UnknownProjectPolicy(StrEnum):
    """How to handle counts whose project code is not in the project list."""

    KEEP = "keep"
    DROP = "drop"
    ERROR = "error"


def with_project(rows: DataFrame, projects: DataFrame, *columns: str) -> DataFrame:
    """Left join project columns by matching ``sitelink`` to the project code. Unknown codes get nulls.

    Duplicate codes resolve to the lowest project id, so the join never fans out.
    """
    unique_projects = first_per_key(projects, ["code"], ["project_id"])
    return rows.join(
        unique_projects.selectExpr("code AS sitelink", *columns), "sitelink", "left"
    )


def of_project_type(
    rows: DataFrame, projects: DataFrame, project_type: str
) -> DataFrame:
    """Return the rows whose ``sitelink`` is a project of the given type."""
    return rows.join(
        _project_codes(projects.filter(F.col("project_type") == project_type)),
        "sitelink",
        "left_semi",
    )


def filter_unknown_codes(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the batch or streaming rows whose non-null ``sitelink`` is not in the project list."""
    return rows.filter("sitelink IS NOT NULL").join(
        _project_codes(projects), "sitelink", "left_anti"
    )


def apply_unknown_policy(
    rows: DataFrame, projects: DataFrame, policy: UnknownProjectPolicy
) -> DataFrame:
    """Keep, drop or raise on rows with an unknown code. Rows with a null ``sitelink`` are always kept."""
    if policy == UnknownProjectPolicy.DROP:
        joined = with_project(rows, projects, "true AS is_known")
        return joined.filter("sitelink IS NULL OR is_known").select(*rows.columns)
    if policy == UnknownProjectPolicy.ERROR:
        examples = (
            filter_unknown_codes(rows, projects)
            .select("sitelink")
            .distinct()
            .orderBy("sitelink")
            .take(10)
        )
        if examples:
            raise IntegrityError(
                f"the project list lacks codes such as {[row.sitelink for row in examples]}"
            )
    return rows


def report_unknown_codes(
    sitelinks: DataFrame, human: DataFrame, projects: DataFrame, strict: bool = False
) -> DataFrame:
    """Count the sitelink rows and the people with a non-null gender for each fill and unknown project code.

    With ``strict``, any unknown code raises :class:`IntegrityError` instead.
    """
    if strict:
        apply_unknown_policy(sitelinks, projects, UnknownProjectPolicy.ERROR)
    link_counts = (
        filter_unknown_codes(sitelinks, projects)
        .groupBy("human_id", "fill_id", "sitelink")
        .count()
    )
    people_with_gender = human.filter("gender IS NOT NULL").selectExpr(
        "qid AS human_id", "fill_id", "gender"
    )
    return (
        link_counts.join(people_with_gender, ["human_id", "fill_id"], "left")
        .groupBy("fill_id", "sitelink")
        .agg(
            F.sum("count").alias("link_rows"), F.count("gender").alias("counted_people")
        )
    )


def _project_codes(projects: DataFrame) -> DataFrame:
    return projects.selectExpr("code AS sitelink")
