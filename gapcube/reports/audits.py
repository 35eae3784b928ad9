"""Data quality checks for loaded snapshots, their labels and the stored metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.model import (
    BIRTH_YEAR,
    BRIDGED_PROPERTIES,
    CITIZENSHIP,
    DEATH_YEAR,
    EVERYONE,
    GENDER,
    OCCUPATION,
    PROJECT,
    STANDARD_CUBE,
    CubeSpec,
    grouping_dimensions,
    grouping_name,
)
from gapcube.operators.cube import count_people, memberships, properties_column
from gapcube.operators.dictionaries import with_long_rows
from gapcube.operators.folding import (
    FillPacking,
    build_packed_profiles,
    mask_column_name,
)
from gapcube.operators.keyed import union_by_name
from gapcube.operators.labels import deduplicate_labels
from gapcube.operators.people import get_bridge_tables, with_row_counts
from gapcube.operators.snapshots import count_rows_per_fill, with_totals
from gapcube.scratch import materialize
from gapcube.session import create_small_df
from gapcube.sources.tables import Tables

# Output column name for each property's distinct count.
_CARDINALITIES = {
    PROJECT: "projects",
    CITIZENSHIP: "countries",
    OCCUPATION: "occupations",
    GENDER: "genders",
    BIRTH_YEAR: "birth_years",
    DEATH_YEAR: "death_years",
}


def audit_integrity(tables: Tables) -> DataFrame:
    """Count missing genders, mismatched or missing sitelink counts, invalid years and orphan rows per fill."""
    count_conditions = {
        "people": "is_person",
        "no_gender": "is_person AND gender IS NULL",
        "count_mismatch": "sitelink_count != sitelink_rows",
        "count_missing": "is_person AND sitelink_count IS NULL",
        "bad_years": "year_of_death < year_of_birth",
    }
    fills = tables.read("fills")
    counts_by_last_year = (
        with_row_counts(tables.read("human"), get_bridge_tables(tables))
        .groupBy(
            "fill_id", F.greatest("year_of_birth", "year_of_death").alias("last_year")
        )
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            *(
                F.expr(
                    f"sum(IF(is_person, 0, {prop.column}_rows)) AS orphan_{prop.list_column}"
                )
                for prop in BRIDGED_PROPERTIES
            ),
        )
        .join(fills.select("fill_id", "dump_date"), "fill_id")
        .withColumn(
            "bad_years", F.expr("IF(last_year > year(dump_date), people, bad_years)")
        )
    )
    return with_totals(
        fills.select("fill_id"), [counts_by_last_year.drop("last_year", "dump_date")]
    )


def release_check(
    tables: Tables, max_shrinkage: float = 0.05, max_shift: float = 0.02
) -> DataFrame:
    """Compare each unpurged fill with its baseline, the latest earlier-dated series fill, to detect a bad load.

    ``gender_shift`` is the total variation distance between the two gender distributions, with null as its own
    category. ``verdict`` is the first match among 'empty', 'first', 'shrunk', 'shifted' and 'ok'.
    """
    series = tables.series()
    baseline_ids = {
        fill.fill_id: next(
            (
                other.fill_id
                for other in reversed(series)
                if other.dump_date < fill.dump_date
            ),
            None,
        )
        for fill in tables.fills()
        if not fill.is_purged
    }
    fill_pairs = create_small_df(
        tables.spark,
        list(baseline_ids.items()),
        "fill_id bigint, baseline_fill_id bigint",
    )
    unpivoted_pairs = fill_pairs.selectExpr(
        "fill_id", "stack(2, fill_id, 1, baseline_fill_id, -1) AS (counted, side)"
    )
    gender_shares = (
        tables.read("human")
        .groupBy(F.col("fill_id").alias("counted"), "gender")
        .count()
        .selectExpr("*", "count / sum(count) OVER (PARTITION BY counted) AS share")
    )
    comparison = (
        unpivoted_pairs.join(gender_shares, "counted")
        .groupBy("fill_id", "gender")
        .agg(
            F.expr("sum(IF(side = 1, count, 0)) AS own"),
            F.sum("count").alias("either"),
            F.expr("sum(side * share) AS moved"),
        )
        .groupBy("fill_id")
        .agg(
            F.expr("sum(own) AS people"),
            F.expr("sum(either - own) AS baseline_people"),
            F.expr("sum(abs(moved)) / 2 AS shift"),
        )
    )
    verdict_expr = f"""CASE WHEN people = 0 THEN 'empty'
                       WHEN baseline_people = 0 THEN 'first'
                       WHEN (baseline_people - people) / baseline_people > {max_shrinkage}D THEN 'shrunk'
                       WHEN shift > {max_shift}D THEN 'shifted' ELSE 'ok' END"""
    return (
        fill_pairs.join(comparison, "fill_id", "left")
        .fillna(0, ["people", "baseline_people"])
        .selectExpr(
            "* EXCEPT (shift)",
            "IF(least(people, baseline_people) > 0, shift, NULL) AS gender_shift",
            f"{verdict_expr} AS verdict",
        )
    )


def compute_cardinalities(tables: Tables) -> DataFrame:
    """Count each property's distinct values and the possible and observed project-country pairs, per fill."""
    distinct_counts = [
        count_rows_per_fill(
            tables.held(prop).select("fill_id", prop.column).dropna().distinct(), name
        )
        for prop, name in _CARDINALITIES.items()
    ]
    pairs = (
        count_people(tables, PROJECT, CITIZENSHIP)
        .select("fill_id", "sitelink", "country")
        .distinct()
    )
    cardinalities = with_totals(
        tables.read("fills").select("fill_id"),
        [*distinct_counts, count_rows_per_fill(pairs, "pairs_used")],
    )
    return cardinalities.selectExpr(
        "fill_id",
        *_CARDINALITIES.values(),
        "projects * countries AS pair_bound",
        "pairs_used",
    )


def find_unlabeled_values(tables: Tables, languages: Sequence[str]) -> DataFrame:
    """Find genders, countries and occupations with an 'absent' or 'blank' label, and count their people across fills."""
    person_values = union_by_name(
        tables.held(prop).selectExpr(
            f"{prop.id} AS property_id",
            f"{prop.column} AS qid",
            f"{'human_id' if prop.bridge else 'qid'} AS person",
        )
        for prop in (GENDER, CITIZENSHIP, OCCUPATION)
    )
    raw_labels = tables.read("entity_label").filter(F.col("lang").isin(list(languages)))
    is_blank = "coalesce(replace(label_text, ' ', ''), '') = '' AS is_blank"
    return (
        person_values.filter("qid IS NOT NULL")
        .groupBy("property_id", "qid")
        .agg(F.count_distinct("person").alias("people"))
        .withColumn("lang", F.explode(F.lit(list(languages))))
        .join(
            deduplicate_labels(
                raw_labels.selectExpr("qid", "lang", "load_seq", is_blank)
            ),
            ["qid", "lang"],
            "left",
        )
        .filter("is_blank IS NOT FALSE")
        .selectExpr(
            "property_id",
            "qid",
            "lang",
            "IF(is_blank, 'blank', 'absent') AS problem",
            "people",
        )
    )


def count_stored_rows(
    tables: Tables, fill_ids: Sequence[int], spec: CubeSpec = STANDARD_CUBE
) -> DataFrame:
    """Count the rows that each fill and grouping added to the metric table and both cell dictionaries.

    ``ratio_ok`` indicates whether the added cells have exactly one long-format row per property.
    """
    key_columns = ["fill_id", "properties"]
    bias_filter = f"bias_property = {spec.bias.id}"
    fill_groupings = [
        (fill_id, grouping_name(grouping), len(grouping))
        for fill_id in fill_ids
        for grouping in spec.groupings
    ]
    metrics = (
        tables.read("metric")
        .filter(bias_filter)
        .selectExpr(*key_columns, "1L AS metric_rows")
    )
    cells = with_long_rows(
        tables.read("cell").filter(bias_filter), tables.read("cell_long")
    ).selectExpr(
        "first_fill_id AS fill_id",
        "properties",
        "1L AS cells_added",
        "long_rows AS long_rows_added",
    )
    return with_totals(
        create_small_df(
            tables.spark,
            fill_groupings,
            "fill_id bigint, properties string, dimensions int",
        ),
        [metrics, cells],
        key_columns,
    ).selectExpr(
        "* EXCEPT (dimensions)",
        "long_rows_added = cells_added * (dimensions + 1) AS ratio_ok",
    )


def compute_suppression_loss(
    tables: Tables, spec: CubeSpec = STANDARD_CUBE, grouping_size: int = 2
) -> DataFrame:
    """Count suppressed cells and people in each grouping of ``grouping_size`` dimensions, per fill and bias value.

    ``hidden_people`` counts people whose cells are all below the threshold.
    """
    groupings = [
        grouping for grouping in spec.groupings if len(grouping) == grouping_size
    ]
    dimensions = grouping_dimensions(groupings)
    threshold = spec.threshold(groupings[0])
    packing = FillPacking.suited_to(tables, dimensions)
    mask_column = mask_column_name(EVERYONE)
    group_columns = ["block", "grouped", spec.bias.column]
    profiles = materialize(
        build_packed_profiles(tables, packing, [spec.bias, *dimensions], [EVERYONE])
    )
    members = memberships(profiles, groupings, spec.bias, [EVERYONE]).select(
        *group_columns,
        "qid",
        mask_column,
        F.struct(*(prop.column for prop in dimensions)).alias("cell"),
    )
    cell_counts = materialize(
        members.groupBy(*group_columns, "cell").agg(packing.count(mask_column, "total"))
    )
    unsuppressed_cells = materialize(
        cell_counts.selectExpr(
            *group_columns, "cell", f"{packing.at_least('total', threshold)} AS shown"
        ).filter("shown != 0")
    )
    people_counts = (
        members.join(unsuppressed_cells, [*group_columns, "cell"], "left")
        .groupBy("qid", *group_columns)
        .agg(
            F.bit_or(mask_column).alias("counted"),
            F.expr(f"bit_or({mask_column} & coalesce(shown, 0)) AS shown"),
        )
        .groupBy(*group_columns)
        .agg(
            packing.count("counted", "people"),
            packing.count("counted & ~shown", "hidden_people"),
        )
    )
    is_suppressed = f"total < {threshold:d}"
    cells_by_fill = packing.unfold(cell_counts, "total").filter("total > 0")
    people_by_fill = packing.unfold(people_counts, "people", "hidden_people").filter(
        "people > 0"
    )
    return (
        union_by_name([cells_by_fill, people_by_fill])
        .groupBy("fill_id", properties_column(), spec.bias.column)
        .agg(
            F.expr("count(total) AS cells"),
            F.expr(f"count_if({is_suppressed}) AS hidden_cells"),
            F.expr(f"sum(IF({is_suppressed}, total, 0)) AS hidden_total"),
            F.expr("sum(people) AS people"),
            F.expr("sum(hidden_people) AS hidden_people"),
        )
    )
