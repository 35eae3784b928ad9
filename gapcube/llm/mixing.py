"""Resample data sources to target mixture weights using capped water-filling.

The plan has one row per source, with its number of whole epochs and a cutoff on a seeded sampling hash (``draw``).
Documents below the cutoff get one extra copy. The number of copies depends only on the plan and the document's own
row, so the plan can be applied without shuffling the text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapcube.llm.columns import sanitize_text
from gapcube.llm.skew import join_salted, salt, collect_salt_mask, with_position
from gapcube.scratch import materialize

# Adds a non-negative ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]

# Sampling hashes have 62 bits. The top 12 select a bucket (``band``), so a task sorts at most 1/4096 of a source.
DRAW_BITS, BAND_SHIFT = 62, 50

# Broadcast the plan if it fits the threshold, estimating each row as its source name plus a fixed overhead.
PLAN_ROW_BYTES = 96
BROADCAST_BYTES = 16 << 20


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Look up weights by source name. Unlisted sources and the null source get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight",
            F.coalesce(
                F.try_element_at(weight_map, "source"), F.lit(float(default_weight))
            ),
        )

    return add_weights


def round_robin_weights(weight_cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([float(value) for value in weight_cycle])[
            (F.col("position") % len(weight_cycle)).cast("int")
        ]
        return (
            with_position(sources, F.asc_nulls_last("source"))
            .withColumn("weight", weight)
            .drop("position")
        )

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` has each source's ``source_size``, ``weight``, ``target`` and ``whole_epochs``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int
    is_small: bool

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row."""
        joined_df = _join_sources(self.sizes, self.sources, self.is_small)
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _num_copies().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row unchanged and repeated once per planned copy."""
        sampling_hash = _sampling_hash(self.seed)
        hashed_df = self.docs.select(
            F.struct("*").alias("row"),
            "source",
            sampling_hash.alias("draw"),
            salt(sampling_hash),
        )
        joined_df = _join_sources(hashed_df, self.sources, self.is_small)
        return joined_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), _num_copies()))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 42,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> MixPlan:
    """Allocate ``budget`` times the total word count of ``docs`` (``doc_id``, ``text``, ``source``) across sources.

    Allocations are proportional to the weights and capped at ``max_epochs`` times the source's size; the excess is
    redistributed by weight. If all weighted sources reach the cap, the mix stays below the budget. Each document
    gets one copy per whole epoch of its source. For the remaining fractional epoch, documents are sampled in seeded
    hash order until the total is as close to the target as possible, which is within half a document.

    A null source forms its own group, null text counts as zero words, and a source with no words is allocated
    nothing. Rows with the same id and text share a hash and are sampled together, as one document of their combined
    size. The result is independent of row order and partitioning, and empty input produces an empty mix. Very long
    texts are only measured, which takes about twenty times their size in executor heap.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    hashed_df = docs.select(
        "doc_id", "source", word_count.alias("size"), _sampling_hash(seed).alias("draw")
    )
    sizes = materialize(hashed_df.select("*", salt("draw")))
    sources = materialize(
        weight_fn(
            sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), collect_salt_mask()
            )
        )
    )
    row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + PLAN_ROW_BYTES
    total_words, plan_bytes = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum(row_bytes)).first()
    )
    use_broadcast = plan_bytes <= broadcast_bytes

    cap = F.col("source_size").cast("double") * max_epochs
    level = _solve_water_filling(sources, cap, budget * total_words)
    target = F.when(
        F.col("weight") > 0, F.least(cap, F.col("weight") * level)
    ).otherwise(0.0)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = sources.withColumn("target", target).withColumn("whole_epochs", epochs)
    return MixPlan(
        docs,
        sizes,
        materialize(_with_sampling_cutoffs(sources, sizes, use_broadcast)),
        seed,
        use_broadcast,
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", sanitize_text()), 64 - DRAW_BITS
    )


def _num_copies() -> Column:
    return F.col("whole_epochs") + (F.col("draw") < F.col("cutoff")).cast("int")


def _join_sources(df: DataFrame, sources: DataFrame, use_broadcast: bool) -> DataFrame:
    """Join the per-source columns onto ``df``, using a broadcast or salted join to avoid skew from large sources."""
    if not use_broadcast:
        return join_salted(df, sources, "source")
    lookup_df = F.broadcast(sources.withColumnRenamed("source", "name").drop("salts"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name", "salt"
    )


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight at which the capped allocations meet the budget, or infinity if they cannot.

    Each iteration clamps the sources that reach their cap and raises the level for the rest, until no more are capped.
    """
    weighted_df = sources.filter("weight > 0")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * level
        num_capped, capped_words, uncapped_weight = weighted_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        if num_capped <= prev_num_capped:
            return level
        level = (budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _with_sampling_cutoffs(
    sources: DataFrame, sizes: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Add the hash ``cutoff`` below which documents are sampled for each source's fractional epoch.

    This computes an exact weighted quantile in two passes: per-band totals locate the band containing the cutoff,
    and then only that band's documents are sorted.
    """
    band = F.shiftright("draw", BAND_SHIFT)

    def preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    band_totals_df = sizes.groupBy("source", band.alias("band")).agg(
        F.sum("size").alias("size"), F.min("salt").alias("salt")
    )
    remaining_words = F.greatest(
        F.col("target") - F.col("whole_epochs") * F.col("source_size"), F.lit(0.0)
    )
    cutoff_bands_df = (
        _join_sources(band_totals_df, sources, use_broadcast)
        .withColumn("wanted", remaining_words - preceding_words("band"))
        .filter("wanted >= 0")
        .groupBy(F.col("source").alias("name"))
        .agg(F.max("band").alias("band"), F.min("wanted").alias("wanted"))
    )
    plan_df = materialize(
        sources.join(cutoff_bands_df, F.expr("source <=> name")).drop("name")
    )
    is_excluded = preceding_words("draw") + F.col("size") / 2 >= F.col("wanted")
    first_excluded_df = (
        _join_sources(sizes, plan_df, use_broadcast)
        .filter(band == F.col("band"))
        .groupBy("source", "draw", "wanted")
        .agg(F.sum("size").alias("size"))
        .withColumn("left_out", F.when(is_excluded, F.col("draw")))
        .groupBy(F.col("source").alias("name"))
        .agg(F.min("left_out").alias("left_out"))
    )
    cutoff = F.coalesce("left_out", F.shiftleft(F.col("band") + 1, BAND_SHIFT))
    return plan_df.join(first_excluded_df, F.expr("source <=> name")).select(
        *sources.columns, cutoff.alias("cutoff")
    )
