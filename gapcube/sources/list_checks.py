"""Validate manually maintained lists before a load, so a missing one can't wipe a table or publish an empty snapshot."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.errors import InputError
from gapcube.session import create_small_df
from gapcube.sources.landing import Landing


def get_list_status(
    landing: Landing, required_columns: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return ``list_state``, ``missing_columns`` and ``data_lines`` for each path in ``required_columns``.

    The state is 'absent' if the path is not a readable file, 'empty' if the file has no lines, 'bad_header' if its
    first line lacks a required column, and 'ok' otherwise. Column names must match exactly.
    """
    readable_paths = landing.readable(required_columns)
    expected_files = [
        (path, sorted(set(names)), path in readable_paths)
        for path, names in required_columns.items()
    ]
    headers = (
        landing.lines_of(readable_paths)
        .groupBy("file_path")
        .agg(
            F.split(F.min_by("line_text", "line_no"), "\t").alias("header"),
            F.expr("count(*) - 1 AS data_lines"),
        )
    )
    return (
        create_small_df(
            landing.spark,
            expected_files,
            "file_path string, required array<string>, is_present boolean",
        )
        .join(headers, "file_path", "left")
        .withColumn(
            "missing_columns",
            F.expr("coalesce(array_except(required, header), required)"),
        )
        .selectExpr(
            "file_path",
            """CASE WHEN NOT is_present THEN 'absent' WHEN header IS NULL THEN 'empty'
                    WHEN size(missing_columns) > 0 THEN 'bad_header' ELSE 'ok' END AS list_state""",
            "missing_columns",
            "coalesce(data_lines, 0) AS data_lines",
        )
    )


def validate_lists(
    landing: Landing, required_columns: Mapping[str, Iterable[str]]
) -> None:
    """Raise a single :class:`InputError` that reports every list that fails validation."""
    errors = [
        (
            f"the header of {path} lacks {', '.join(missing)}"
            if state == "bad_header"
            else f"{path} is {state}"
        )
        for path, state, missing, _ in sorted(
            get_list_status(landing, required_columns).collect()
        )
        if state != "ok"
    ]
    if errors:
        raise InputError("; ".join(errors))
