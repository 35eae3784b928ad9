"""Property coverage of the people in a dump, broken down by gender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_person_properties(people_df: DataFrame) -> DataFrame:
    """Return one row per dump, person and ``property_id``, with the person's gender, which may be null."""
    return people_df.select(
        "file_path", "qid", "gender", F.explode("property_ids").alias("property_id")
    )


def compute_property_coverage(
    people_df: DataFrame, properties_df: DataFrame
) -> DataFrame:
    """Compute the count (``total``) and share (``coverage``) of people with each property, per dump and gender.

    Every gender in the dump is listed for every property, since zero coverage is the largest possible gap.
    Both inputs are aggregated before the join.
    """
    gender_counts_df = (
        people_df.filter("gender IS NOT NULL").groupBy("file_path", "gender").count()
    )
    dump_genders_df = gender_counts_df.groupBy("file_path").agg(
        F.expr("collect_list(struct(gender, count AS people)) AS genders")
    )
    return (
        properties_df.groupBy("file_path", "property_id", "gender")
        .count()
        .groupBy("file_path", "property_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(IF(gender IS NULL, NULL, struct(gender, count)))) AS totals"
            )
        )
        .join(dump_genders_df, "file_path")
        .selectExpr("*", "inline(genders)")
        .withColumn("total", F.coalesce(F.try_element_at("totals", "gender"), F.lit(0)))
        .selectExpr(
            "file_path", "property_id", "gender", "total", "total / people AS coverage"
        )
    )
