"""Reader for manually maintained lists: tab-separated files with a header and no quoting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.errors import InputError


def read_tsv(
    lines_df: DataFrame,
    columns: Mapping[str, str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Parse the lines of one TSV file into string columns, plus ``line_no``.

    ``columns`` maps each output column to its header name, so column order in the file does not
    matter. ``constants`` are added to every record and override file columns. Empty or missing
    fields become null; 'NA' is not treated as null.

    Raises :class:`InputError` eagerly if the header is missing or lacks a required column.
    """
    header = lines_df.orderBy("line_no").first()
    if header is None:
        raise InputError(
            f"the list of {', '.join(columns.values())} is absent or empty"
        )
    header_names = header.line_text.split("\t")
    missing = sorted(
        {name for column, name in columns.items() if column not in (constants or {})}
        - set(header_names)
    )
    if missing:
        raise InputError(f"the header of {header.file_path} lacks {', '.join(missing)}")

    def extract_field(name: str) -> Column:
        if name not in header_names:
            return F.lit(None).cast("string")
        return F.nullif(
            F.get(F.split("line_text", "\t"), header_names.index(name)), F.lit("")
        )

    column_exprs = {column: extract_field(name) for column, name in columns.items()}
    column_exprs |= {
        column: F.lit(value) for column, value in (constants or {}).items()
    }
    records_df = lines_df.filter(F.col("line_no") > header.line_no)
    return records_df.select(
        "line_no", *(expr.alias(column) for column, expr in column_exprs.items())
    )
