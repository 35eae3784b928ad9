"""Person profiles: one row per fill and person, with each bridge table aggregated into an array.

Aggregating a bridge table before the join means each table is shuffled once, on the person key rather
than on a skewed value. Duplicate rows are removed map-side, and the data per person is bounded by the
number of projects, countries or occupations.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.model import BRIDGED_PROPERTIES, Property
from gapcube.operators.keyed import union_by_name
from gapcube.sources.tables import Tables

# ``qid`` comes first because Spark's sort can compare only the first key column without decoding rows.
PERSON_KEY = ["qid", "fill_id"]


def build_profiles(
    tables: Tables,
    properties: Iterable[Property] = BRIDGED_PROPERTIES,
    among: DataFrame | None = None,
) -> DataFrame:
    """Build one profile per fill and person, including the values of the given bridged properties.

    A profile has the columns of ``human`` plus one sorted array per bridge table, which is empty if the
    person has no values. Orphaned bridge rows are dropped. ``among`` is an optional DataFrame of ``qid``
    values used to filter every table before the shuffle.
    """

    def filter_by_qid(df: DataFrame) -> DataFrame:
        renamed = df.withColumnRenamed("human_id", "qid")
        return renamed if among is None else renamed.join(among, "qid", "left_semi")

    profiles = filter_by_qid(tables.read("human"))
    for prop in sorted({prop for prop in properties if prop.bridge}):
        values = (
            filter_by_qid(tables.held(prop))
            .groupBy(*PERSON_KEY)
            .agg(F.collect_set(prop.column).alias("held"))
        )
        # Never broadcast a bridge table: it grows with the number of people and is far larger in memory than on disk.
        profiles = profiles.join(values.hint("merge"), PERSON_KEY, "left").selectExpr(
            "* EXCEPT (held)",
            f"sort_array(coalesce(held, array())) AS {prop.list_column}",
        )
    return profiles


def build_profiles_with_orphans(tables: Tables) -> DataFrame:
    """Like :func:`build_profiles`, but add a row flagged ``is_orphan`` for each id found only in bridge tables."""
    human = tables.read("human")
    bridges = (
        df.withColumnRenamed("human_id", "qid")
        for df in get_bridge_tables(tables).values()
    )
    return (
        union_by_name([human.withColumn("is_person", F.lit(True)), *bridges])
        .groupBy(*PERSON_KEY)
        .agg(
            F.expr("count(is_person) = 0 AS is_orphan"),
            *(
                F.max(column).alias(column)
                for column in human.columns
                if column not in PERSON_KEY
            ),
            *(
                F.sort_array(F.collect_set(prop.column)).alias(prop.list_column)
                for prop in BRIDGED_PROPERTIES
            ),
        )
    )


def explode_profiles(profiles: DataFrame, *properties: Property) -> DataFrame:
    """Explode profiles with a non-null gender into one row per combination of the given properties' values."""
    df = profiles.filter("gender IS NOT NULL")
    for prop in properties:
        df = df.selectExpr("*", f"explode({prop.list_column}) AS {prop.column}")
    return df


def to_bridge_rows(profiles: DataFrame, prop: Property) -> DataFrame:
    """Explode a property's array column into bridge table rows."""
    return profiles.selectExpr(
        "fill_id", "qid AS human_id", f"explode({prop.list_column}) AS {prop.column}"
    )


def with_row_counts(
    people: DataFrame, bridges: Mapping[Property, DataFrame], scope: str = "fill_id"
) -> DataFrame:
    """Return every id in ``people`` or the bridge tables, with its row count in each bridge table.

    ``people`` must have one row per person and ``scope``. The count columns are named after the bridge
    columns, such as ``country_rows``, and ``is_person`` is false for ids found only in bridge tables. The
    tables are unioned and aggregated in one shuffle, which avoids an outer join per bridge table.
    """
    key = ["qid", scope]
    flagged = [
        df.selectExpr(scope, "human_id AS qid", f"true AS in_{prop.column}")
        for prop, df in bridges.items()
    ]
    return (
        union_by_name([people.withColumn("is_person", F.lit(True)), *flagged])
        .groupBy(*key)
        .agg(
            F.expr("count(is_person) > 0 AS is_person"),
            *(
                F.expr(f"max({column}) AS {column}")
                for column in people.columns
                if column not in key
            ),
            *(
                F.expr(f"count(in_{prop.column}) AS {prop.column}_rows")
                for prop in bridges
            ),
        )
    )


def get_bridge_tables(
    tables: Tables, properties: Iterable[Property] = BRIDGED_PROPERTIES
) -> dict[Property, DataFrame]:
    """Return the bridge table for each property that has one."""
    return {prop: tables.held(prop) for prop in properties if prop.bridge}
