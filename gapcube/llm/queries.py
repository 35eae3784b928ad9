"""Predefined corpus queries. Each runs one operator on a full Parquet table in a directory and summarizes the result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.llm.decontamination import find_leaks
from gapcube.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    generate_layout_examples,
)
from gapcube.llm.lexical_search import build_index, search
from gapcube.llm.license_templates import TemplateKind
from gapcube.llm.licenses import scan_licenses
from gapcube.llm.mixing import MixPlan, round_robin_weights, plan_mix
from gapcube.llm.multi_index import find_nearest_neighbours
from gapcube.llm.pii import CORE_RECOGNISERS, find_pii
from gapcube.llm.simhash import near_duplicates
from gapcube.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from gapcube.llm.token_files import read_token_files, write_token_files
from gapcube.llm.toxicity import ToxicityModel, fit_toxicity
from gapcube.scratch import materialize, scratch_path

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def round_trip_token_files(docs: DataFrame) -> DataFrame:
    """Write token files to the scratch directory and read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word-shingle SimHash and the smallest id in its component at Hamming radius 3."""
    groups = near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, allowing at most one edit per ten characters."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and CRC-32 in the binary token files of the whole corpus."""
    return round_trip_token_files(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of emails, IP addresses, card and phone numbers, plus all PII spans."""
    kinds = [recogniser.kind for recogniser in CORE_RECOGNISERS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = train_toxicity_model(docs, data_dir).score(docs)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many characters fit."""
    counts = prefix_token_counts(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    prefix_tokens = F.col("prefix_tokens")
    return counts.select(
        "doc_id",
        "n_bytes",
        total_tokens(prefix_tokens).alias("n_tokens"),
        (total_tokens(prefix_tokens) > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(prefix_tokens, CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's licence-family mentions, all matched labels, and the best match score."""
    mentions = F.filter(
        "matches", lambda match: match["kind"] == TemplateKind.MENTION.value
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).cast("long").alias("first_word"),
        F.array_max(mentions["start"]).cast("long").alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the standard mix."""
    allocation = plan_standard_mix(
        read_table(spark, data_dir, "documents")
    ).allocation()
    taken_expr = "size * copies AS taken"
    return allocation.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source", "copies"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip each page's boilerplate, using a labeller trained on layouts generated from the pages' own words."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_labeller(generate_layout_examples(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, with exact integer scores."""
    index = materialize(build_index(read_table(spark, data_dir, "documents")))
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    return search(index, queries, k=50).withColumnRenamed("query_id", "item_id")
