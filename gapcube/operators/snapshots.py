"""DataFrame operators for the fill registry."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.fills import FillState, FillType
from gapcube.functions.collections import translate
from gapcube.operators.keyed import union_by_name
from gapcube.sources.tables import Tables

# Maps the JSON text of ``detail.active`` to the fill state.
_STATE_BY_ACTIVE_FLAG = {
    "true": FillState.PUBLISHED.value,
    "false": FillState.SUPERSEDED.value,
    "null": FillState.BUILDING.value,
}

_FAILED_STAGES_EXPR = """
    sort_array(coalesce(map_keys(map_filter(
        try_variant_get(parsed, '$.stages', 'map<string, variant>'),
        (name, stage) -> try_variant_get(stage, '$.exception', 'string') IS NOT NULL)), array()))"""


def describe_fills(fills: DataFrame) -> DataFrame:
    """Flatten each fill's ``detail`` JSON into columns.

    The JSON is parsed as a variant, because the JSON path functions cannot distinguish null from a missing field.
    """
    state = translate(
        F.expr("to_json(try_variant_get(parsed, '$.active'))"), _STATE_BY_ACTIVE_FLAG
    )
    deleted_date = F.expr("try_variant_get(parsed, '$.deleted_date', 'string')")
    return fills.withColumn("parsed", F.try_parse_json("detail")).select(
        "fill_id",
        "dump_date",
        F.date_format("dump_date", "yyyyMMdd").alias("snapshot_date"),
        translate(
            "fill_type", {fill_type.value: fill_type.name for fill_type in FillType}
        ).alias("type_name"),
        F.coalesce(state, F.lit(FillState.NONE.value)).alias("fill_state"),
        deleted_date.alias("deleted_date"),
        deleted_date.isNotNull().alias("is_purged"),
        F.expr(_FAILED_STAGES_EXPR).alias("failed_stages"),
    )


def count_rows_per_fill(df: DataFrame, name: str) -> DataFrame:
    """Count the rows in each fill, returning the count as the column ``name``."""
    return df.groupBy("fill_id").agg(F.expr(f"count(*) AS {name}"))


def with_totals(
    df: DataFrame, counts: Sequence[DataFrame], key: Sequence[str] = ("fill_id",)
) -> DataFrame:
    """Sum the non-key columns of ``counts`` by key and left join them to ``df``, filling missing totals with 0."""
    unioned = union_by_name(counts)
    count_columns = [column for column in unioned.columns if column not in key]
    totals = unioned.groupBy(*key).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_columns)
    )
    return df.join(totals, list(key), "left").fillna(0, count_columns)


def read_at_dates(
    tables: Tables, name: str, requests: Mapping[str, date | None]
) -> DataFrame:
    """Read a table at each requested date in one pruned scan, with the request name in ``requested``.

    A date resolves to its published fill, falling back to its building fill, and yields no rows if it has neither.
    ``None`` resolves to the latest published fill.
    """
    resolved = {
        request: tables.fills().resolve(dump_date)
        for request, dump_date in requests.items()
    }
    fill_ids = {
        request: fill.fill_id for request, fill in resolved.items() if fill is not None
    }
    names = F.array(
        *(
            F.when(F.col("fill_id") == fill_id, request)
            for request, fill_id in fill_ids.items()
        )
    )
    df = tables.at(fill_ids.values()).read(name)
    return df.select(
        F.explode(names.cast("array<string>")).alias("requested"), "*"
    ).filter("requested IS NOT NULL")
