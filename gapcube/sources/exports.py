"""Label exports for the front end. Writers require a new output path and never overwrite existing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Plain TSV, matching the manually maintained lists: no quoting, escaping or trimming.
_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "escape": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_label_files(labels: DataFrame, path: str) -> None:
    """Write ``id``, ``label`` and ``lang`` as TSV with a header, partitioned into ``language=<lang>`` folders.

    The format has no quoting, so the write fails if a label contains a tab or line feed.
    """
    is_tsv_safe = F.expr(r"label_text IS NULL OR NOT label_text RLIKE '[\t\n]'")
    label = F.when(is_tsv_safe, F.col("label_text")).otherwise(
        F.raise_error("a label holds a tab or line feed")
    )
    df = labels.select(
        F.col("qid").alias("id"),
        label.alias("label"),
        "lang",
        F.col("lang").alias("language"),
    )
    df.hint("rebalance", "language").write.partitionBy("language").options(
        **_TSV_OPTIONS
    ).csv(path)


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    df = (
        spark.read.schema("id bigint, label string, lang string")
        .options(**_TSV_OPTIONS)
        .csv(path)
    )
    return df.selectExpr("id AS qid", "label AS label_text", "lang")


def write_json_map(entries: DataFrame, path: str) -> None:
    """Write a two-column (key, text) DataFrame to a single file as one JSON object, sorted by key.

    The object is never built as a single value: it is streamed one member per line through a sort that can spill.
    """
    member = F.regexp_replace(
        F.expr("to_json(map(string(key), value))"), r"\A\{|\}\z", ""
    )
    members = entries.toDF("key", "value").select(
        F.lit(1).alias("section"), "key", member.alias("text")
    )
    braces = entries.sparkSession.sql(
        "SELECT * FROM VALUES (0, '{'), (2, '}') AS braces (section, text)"
    )
    lines = (
        members.unionByName(braces, allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions("section", "key")
        .selectExpr("*", "monotonically_increasing_id() AS line")
    )
    lines.selectExpr("concat(IF(section = 1 AND line > 1, ',', ''), text)").write.text(
        path
    )


def read_json_map(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.selectExpr(
        "explode(from_json(value, 'map<string, string>')) AS (map_key, label_text)"
    )
