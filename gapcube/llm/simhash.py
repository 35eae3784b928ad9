"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Unlike random bit sampling, a covering family of masks misses no pair (Pagh, "Locality-sensitive hashing
without false negatives", 2016). Fingerprints are deduplicated before the search, each bucket emits a
spanning forest instead of all its pairs, and every join on a fingerprint, bucket or group is salted.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gapcube.llm.columns import sanitize_text
from gapcube.llm.skew import join_salted, salt, collect_salt_mask
from gapcube.operators.graph import connected_components
from gapcube.scratch import materialize, unique_name

FINGERPRINT_BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed long, by a per-bit majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return masks that all include ``fixed_mask``, such that any ``radius`` other bits are all excluded by some mask.

    Every free bit gets a non-zero code of ``radius + 1`` bits, and mask v contains the bits whose code has an odd
    overlap with v. No ``radius`` codes span the whole space, so some v is orthogonal to all of them.
    """
    n_codes = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    return [
        fixed_mask
        | sum(
            1 << bit
            for index, bit in enumerate(free_bits)
            if ((index % n_codes + 1) & vector).bit_count() % 2
        )
        for vector in range(1, n_codes + 1)
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, split_above: int = 2048
) -> DataFrame:
    """Return ``src``, ``dst`` edges between distinct fingerprints, with the same components as all pairs within ``radius``.

    A bucket with more than ``split_above`` fingerprints is split by a second covering family over the bits
    that its mask left free. This misses no pair and leaves about a quarter of the bits free, so at radius 3
    no bucket can hold more than 2 ** 16 distinct fingerprints, regardless of the corpus.
    """
    masks = covering_masks(radius)
    secondary_masks = F.array(
        *(_to_long_array(covering_masks(radius, mask)) for mask in masks)
    )

    def bucket_key(mask: Column) -> Column:
        return F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))

    entries = fingerprints.select(
        "fingerprint", F.posexplode(_to_long_array(masks)).alias("table", "mask")
    ).select(
        "fingerprint",
        "table",
        bucket_key(F.col("mask")).alias("bucket"),
        salt("fingerprint"),
    )
    collision_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), collect_salt_mask())
        .filter("size > 1")
    )
    final_keys = F.when(
        F.col("size") > split_above,
        F.transform(secondary_masks[F.col("table")], bucket_key),
    ).otherwise(F.array("bucket"))
    buckets = (
        join_salted(entries, collision_buckets, "bucket")
        .select("fingerprint", F.explode(final_keys).alias("bucket"))
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for row in batch["members"]
                for edge in _spanning_forest(row.values.to_numpy(), radius)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
            )

    return (
        buckets.select("members")
        .mapInArrow(generate_edges, "src long, dst long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and its group's smallest id as ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and each connected component is a
    group. Null and empty texts have fingerprint zero and so share a group. Duplicate rows are preserved. A row with
    a null id is linked like any other; ``component_id`` is null only if every id in the group is null. Empty input
    gives empty output. A very long text is hashed in one piece, using about 25 times its size in memory.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` group: the one with the smallest ``doc_id``.

    Ties are broken by a hash of the text. If rows match on both, an arbitrary one is kept.
    """
    key_col = unique_name("identity")
    representatives = _assign_duplicate_groups(docs, shingle_words, radius).filter(
        "identity <=> leader"
    )
    # Casting to string gives the join key the same type on both sides, so the join reuses the deduplication shuffle.
    keys = representatives.select(
        F.col("leader").cast("string").alias(key_col)
    ).distinct()
    deduplicated = docs.withColumn(key_col, _row_key().cast("string")).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(keys, key_col, "left_semi").drop(key_col)


def _row_key() -> Column:
    """Return a row key that sorts by ascending ``doc_id``, nulls last, and then by text hash."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(sanitize_text()).alias("digest"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity`` and ``fingerprint``, and its group's minimum identity as ``leader``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed_docs = materialize(
        docs.select(
            "doc_id",
            _row_key().alias("identity"),
            simhash(sanitize_text().cast("binary")).alias("fingerprint"),
            salt(F.monotonically_increasing_id()),
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), collect_salt_mask()
        )
    )
    components = connected_components(
        materialize(build_fingerprint_edges(fingerprints, radius))
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select(
        "fingerprint",
        "first",
        F.col("salts").alias("row_salts"),
        F.coalesce("component", "fingerprint").alias("component"),
        salt("fingerprint"),
    )
    representatives = members.groupBy("component").agg(
        F.min("first").alias("leader"), collect_salt_mask()
    )
    assignments = join_salted(members, representatives, "component").selectExpr(
        "fingerprint", "leader", "row_salts AS salts"
    )
    return join_salted(hashed_docs, assignments, "fingerprint")


def _to_long_array(masks: Sequence[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _spanning_forest(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield an edge from each non-root fingerprint in a bucket to its component's root, using linear memory."""
    while len(members) > 1:
        root, members = members[0], members[1:]
        frontier = [root]
        while frontier and len(members):
            within_radius = (
                np.bitwise_count((members ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = members[within_radius]
            members = members[~within_radius]
            frontier.extend(neighbours)
            yield from zip(neighbours, repeat(root))
