"""Find and drop documents that contain an exact or approximate match of a benchmark item.

The benchmark is indexed with :mod:`gapcube.llm.cgk` and broadcast, so the documents are never shuffled. The index size
is estimated first: a large benchmark is split into slices of bounded size, with one scan of the documents per slice.
Tasks build the slice indexes and write them to shared storage, from which they are broadcast one at a time.
"""

import logging
import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.llm.batches import iter_block_slices, release_memory
from gapcube.llm.cgk import TextNormalizer, WindowIndex, to_code_points
from gapcube.llm.columns import sanitize_text
from gapcube.llm.short_items import SHORT_ITEM_CHARS, normalize_tokens
from gapcube.scratch import materialize, materialize_counting, release

log = logging.getLogger(__name__)

# Items such as "yes", "n/a" or a year occur everywhere, so by default they do not cause documents to be dropped.
DEFAULT_DROP_MIN_CHARS = 5

# (prefix length, number of embeddings) pairs, ordered from cheapest to most thorough.
SEARCH_PARAM_GRID = (
    (12, 8),
    (10, 8),
    (10, 16),
    (9, 16),
    (8, 16),
    (8, 32),
    (6, 32),
    (4, 64),
)
RECALL_TRIALS = 400

# Approximate index size per item segment with 16 embeddings, excluding the item's text.
INDEX_BYTES_PER_SEGMENT = 1_700
# Minimum size estimate per item, which also bounds the number of items in a slice.
INDEX_BYTES_PER_ITEM = 20_000
SLICE_BYTES = 200 << 20

# A serialized index is split into rows of this size, since Spark reads and writes thousands of rows at once.
CHUNK_BYTES = 8 << 10

_LEAKS_SCHEMA = "array<struct<item_id: long, item_chars: int, edits: int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "item_chars": pa.int32(), "edits": pa.int32()})
)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_rate: float = 0.1,
    recall: float = 0.95,
    seed: int = 42,
    slice_bytes: int = SLICE_BYTES,
    min_chars: int = 1,
) -> DataFrame:
    """Return one row per matching document and benchmark item: ``doc_id``, ``item_id``, ``item_chars``, ``edits``.

    Case, punctuation and spacing are ignored. A document matches an item if any substring of its full ``text`` is
    within ``max_edit_rate`` edits per character of the item's ``text``. Every match is verified, and exact matches
    are always found. The ``recall`` target is met for matches with the maximum number of edits, whether placed at
    random or spread evenly, and for both short and long items. Recall is higher for fewer edits.

    All items are searched at that rate, except those shorter than ``min_chars`` (see :func:`find_skipped_items`). An
    item that normalizes to fewer than 16 characters must match on word boundaries, and its symbols count as characters.

    Null and empty documents never match. Duplicate documents are each reported; items with identical text are
    deduplicated to their smallest id. Either input may be empty. A very long text needs about 20 times its size in
    memory.
    """
    leak_dfs = []
    for leak_finder, is_last in _iter_leak_finders(
        benchmark_df, max_edit_rate, recall, seed, slice_bytes, min_chars
    ):
        leaks_df = docs_df.select("doc_id", F.inline(leak_finder(sanitize_text())))
        leak_dfs.append(leaks_df if is_last else materialize(leaks_df))
    return reduce(lambda left, right: left.unionByName(right), leak_dfs)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_rate: float = 0.1,
    recall: float = 0.95,
    seed: int = 42,
    slice_bytes: int = SLICE_BYTES,
    min_chars: int = DEFAULT_DROP_MIN_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` matches. Logs a warning for skipped items (:func:`find_skipped_items`)."""
    materialized_dfs = []
    for leak_finder, is_last in _iter_leak_finders(
        benchmark_df, max_edit_rate, recall, seed, slice_bytes, min_chars
    ):
        docs_df = docs_df.filter(F.size(leak_finder(sanitize_text())) == 0)
        if not is_last:
            docs_df = materialize(docs_df)
            release(*materialized_dfs)
            materialized_dfs = [docs_df]
    return docs_df


def find_skipped_items(
    benchmark_df: DataFrame, min_chars: int = DEFAULT_DROP_MIN_CHARS
) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``chars`` of the items that ``min_chars`` excludes from the search.

    Whitespace and sentence punctuation are not counted, and a null text has zero characters.
    """
    char_counts_df = benchmark_df.select(
        "item_id", "text", _count_significant_chars().alias("chars")
    )
    return char_counts_df.filter(F.col("chars") < max(min_chars, 1))


def tune_search_params(
    items: Sequence[str], max_edit_rate: float, recall: float, seed: int
) -> tuple[int, int]:
    """Return the first ``SEARCH_PARAM_GRID`` entry that meets ``recall`` on maximally edited copies of the items.

    Items must be normalized. Each power-of-two length bucket and each edit placement strategy must meet the target
    separately, so easy cases cannot mask hard ones. Entries whose prefix is longer than every item's segments are
    skipped.
    """
    rng = random.Random(seed)
    cases = []
    for _, length_bucket in groupby(
        sorted(items, key=len), lambda item: len(item).bit_length()
    ):
        length_bucket = list(length_bucket)
        sample = rng.sample(length_bucket, min(len(length_bucket), RECALL_TRIALS))
        trial_indices = [i % len(sample) for i in range(RECALL_TRIALS)]
        # Normalizing the edited copies again would change their edit distance.
        edited_batches = [
            to_code_points(
                [
                    _apply_random_edits(
                        sample[item_idx], max_edit_rate, choose_positions, rng
                    )
                    for item_idx in trial_indices
                ]
            )
            for choose_positions in (
                _adversarial_edit_positions,
                _random_edit_positions,
            )
        ]
        cases.append((sample, set(enumerate(trial_indices)), edited_batches))

    def meets_recall(
        params: tuple[int, int],
        sample: list[str],
        expected: set[tuple[int, int]],
        edited_batches: list,
    ) -> bool:
        index = WindowIndex(sample, max_edit_rate, *params, seed)
        return all(
            len(index.collisions(*batch) & expected) >= recall * len(expected)
            for batch in edited_batches
        )

    max_segment_len = max(
        len(item) // (int(max_edit_rate * len(item)) + 1) for item in items
    )
    for params in [
        params for params in SEARCH_PARAM_GRID if params[0] <= max_segment_len
    ] or SEARCH_PARAM_GRID[-1:]:
        if all(meets_recall(params, *case) for case in cases):
            return params
    raise ValueError(
        f"a recall of {recall} cannot be reached at {max_edit_rate} edits per character"
    )


def _count_significant_chars() -> Column:
    @F.arrow_udf("int")
    def count_chars(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(normalize_tokens(text).replace(" ", ""))
                for text in texts.to_pylist()
            ],
            pa.int32(),
        )

    return count_chars(sanitize_text())


def _random_edit_positions(length: int, edits: int, chance: random.Random) -> list[int]:
    return chance.sample(range(length), edits)


def _adversarial_edit_positions(
    length: int, edits: int, chance: random.Random
) -> list[int]:
    """Pick an edit position in all but one of the item's segments, which is the worst case for the index."""
    segments = list(pairwise(i * length // (edits + 1) for i in range(edits + 2)))
    return [chance.randrange(*segment) for segment in chance.sample(segments, edits)]


def _apply_random_edits(
    item: str,
    edit_rate: float,
    choose_positions: Callable[[int, int, random.Random], list[int]],
    chance: random.Random,
) -> str:
    characters = list(item)
    for position in sorted(
        choose_positions(len(item), int(edit_rate * len(item)), chance), reverse=True
    ):
        num_deleted, num_inserted = chance.choice([(1, 0), (0, 1), (1, 1)])
        characters[position : position + num_deleted] = chance.choices(
            item, k=num_inserted
        )
    return "".join(characters)


def _iter_leak_finders(
    benchmark_df: DataFrame,
    max_edit_rate: float,
    recall: float,
    seed: int,
    slice_bytes: int,
    min_chars: int,
) -> Iterator[tuple[Callable[[Column], Column], bool]]:
    """Yield ``(udf, is_last)`` for each benchmark slice. The UDF maps a text column to an array of its leaks.

    Each slice's broadcast is destroyed before the next is loaded, so callers must materialize all results but the last.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    # Deduplicate by text, keeping the smallest id, so that duplicates cannot skew a slice.
    deduplicated_df = items_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    min_length = max(min_chars, 1)
    flagged_df, num_skipped = materialize_counting(
        deduplicated_df.withColumn("skipped", _count_significant_chars() < min_length),
        "skipped",
    )
    if num_skipped:
        log.warning(
            "%d distinct benchmark items have under %d characters and are skipped",
            num_skipped,
            min_length,
        )
    items_df = flagged_df.filter("NOT skipped")
    num_segments = F.length("text") * max_edit_rate + 1
    index_bytes = F.greatest(
        num_segments * INDEX_BYTES_PER_SEGMENT, F.lit(INDEX_BYTES_PER_ITEM)
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + index_bytes)).first()[0] or 1
    )
    num_slices = math.ceil(total_bytes / slice_bytes)

    def build_slice_index(key: tuple, table: pa.Table) -> pa.Table:
        pairs = sorted(zip(table["text"].to_pylist(), table["item_id"].to_pylist()))
        payload = cloudpickle.dumps(_SliceIndex(pairs, max_edit_rate, recall, seed))
        release_memory()
        starts = range(0, len(payload), CHUNK_BYTES)
        chunks = [payload[start : start + CHUNK_BYTES] for start in starts]
        return pa.table(
            {
                "slice": [key[0].as_py()] * len(starts),
                "start": list(starts),
                "chunk": chunks,
            }
        )

    sliced_df = items_df.withColumn(
        "slice", F.pmod(F.xxhash64("text"), F.lit(num_slices))
    ).repartition(num_slices, "slice")
    indexes_df = materialize(
        sliced_df.groupBy("slice").applyInArrow(
            build_slice_index, "slice long, start long, chunk binary"
        )
    )
    release(flagged_df)
    for slice_id in range(num_slices - 1):
        index_broadcast = _broadcast_slice(indexes_df, slice_id)
        yield _make_leak_finder(index_broadcast), False
        index_broadcast.destroy()
    index_broadcast = _broadcast_slice(indexes_df, num_slices - 1)
    release(indexes_df)
    yield _make_leak_finder(index_broadcast), True


def _broadcast_slice(indexes_df: DataFrame, slice_id: int) -> Broadcast:
    """Broadcast a one-element list with the slice's pickled :class:`_SliceIndex`, or ``None`` for an empty slice."""
    payload = b"".join(
        row.chunk
        for row in sorted(indexes_df.filter(F.col("slice") == slice_id).collect())
    )
    return indexes_df.sparkSession.sparkContext.broadcast([payload or None])


class _SliceIndex:
    """An index of (text, id) pairs. Short items with symbols go in a separate index that searches tokenized text."""

    def __init__(
        self,
        items: Iterable[tuple[str, int]],
        max_edit_rate: float,
        recall: float,
        seed: int,
    ):
        normalizer = TextNormalizer()
        item_groups = {False: [], True: []}
        for text, item_id in items:
            normalized = normalizer.text(text)
            pattern = (
                normalize_tokens(text)
                if len(normalized) < SHORT_ITEM_CHARS
                else normalized
            )
            item_groups[pattern != normalized].append((pattern, item_id))
        self._indexes = []
        for is_tokenized, group in item_groups.items():
            if patterns := [pattern for pattern, _ in group]:
                index = WindowIndex(
                    patterns,
                    max_edit_rate,
                    *tune_search_params(patterns, max_edit_rate, recall, seed),
                    seed,
                )
                self._indexes.append(
                    (
                        index,
                        is_tokenized,
                        [(item_id, len(pattern)) for pattern, item_id in group],
                    )
                )

    def leaks(
        self, texts: Sequence[str], normalizer: TextNormalizer
    ) -> list[list[tuple[int, int, int]]]:
        """Return, for each text, the id, length and edit distance of every matching item."""
        matches = [[] for _ in texts]
        for index, is_tokenized, items in self._indexes:
            codes = (
                to_code_points([f"{normalize_tokens(text)} " for text in texts])
                if is_tokenized
                else normalizer.codes(texts)
            )
            for (text_idx, item_idx), edits in index.find(*codes).items():
                matches[text_idx].append((*items[item_idx], edits))
        return matches


def _make_leak_finder(index_broadcast: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Replace the pickled bytes in place, so that each worker deserializes the index once and does not keep both.
        if isinstance(index_broadcast.value[0], bytes):
            index_broadcast.value[0] = cloudpickle.loads(index_broadcast.value[0])
        index = index_broadcast.value[0]
        normalizer = TextNormalizer()
        for batch in batches:
            matches = [[]] * len(batch)
            if index:
                for block_slice in iter_block_slices(batch):
                    matches[block_slice] = index.leaks(
                        batch[block_slice].to_pylist(), normalizer
                    )
            yield pa.array(matches, _LEAKS_ARROW_TYPE)

    return find_leaks_udf
