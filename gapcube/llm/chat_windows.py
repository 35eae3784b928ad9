"""Split conversations into training examples: windows of whole turns within a token budget, each with a loss mask.

Window boundaries are chosen from prefix sums of token counts. Later windows repeat the system turn and a limited
history before their new turns. Repeated turns are masked, so every response is a target in exactly one window.

Turns are shuffled and sorted once, and a task holds about one window in memory at a time. Windows never cross the
boundary of a section, which is a few thousand turns long. A section therefore depends only on the preceding system turn
and history, so the sections of a very long conversation can be formatted in separate tasks.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import attrgetter, itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapcube.llm.batches import (
    rows_to_batches,
    cache_per_worker,
    batches_to_rows,
    split_batches_by_bytes,
)
from gapcube.llm.chat_template import ChatTemplate
from gapcube.llm.columns import sanitize_text
from gapcube.llm.sections import (
    SECTION_TURNS,
    long_conversation_filter,
    with_turn_index_by_range,
)
from gapcube.llm.token_ids import Encoder
from gapcube.scratch import materialize, release

BLOCK_BYTES = 1 << 20
TOKENS_PER_BATCH = 1 << 19

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window_no": pa.int32(),
        "n_repeated": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class WindowLimits:
    """Limits on tokens per window, repeated history (in turns and in tokens), and turns per section."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = SECTION_TURNS

    def __post_init__(self) -> None:
        if self.tokens < 1 or min(self.history_turns, self.history_tokens) < 0:
            raise ValueError(
                "a window needs a positive budget, and its history cannot be negative"
            )
        if self.section_turns < max(self.history_turns, 1):
            raise ValueError("a section cannot be empty or shorter than the history")


class Turn(NamedTuple):
    """A formatted turn. ``start`` and ``end`` are cumulative token offsets, and the body slices exclude the delimiters.

    A turn with ``is_context`` set belongs to an earlier section and is only used as repeated context.
    """

    start: int
    end: int
    is_system: bool
    is_target: bool
    text: str
    ids: np.ndarray
    body_chars: slice
    body_ids: slice
    is_context: bool = False


def build_chat_windows(
    turns_df: DataFrame,
    tokenizer_path: str,
    limits: WindowLimits = WindowLimits(),
    template: ChatTemplate = ChatTemplate(),
    target_roles: Collection[str] = ("assistant",),
    system_role: str = "system",
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``. The output columns are:

    - ``conv_id`` and the zero-based ``window_no``; a conversation's windows are contiguous and in order;
    - ``n_repeated``: the number of leading turns repeated from an earlier window;
    - ``text`` and ``loss_spans``, the end-exclusive code point ranges of the text of its new target turns;
    - ``input_ids`` and ``loss_mask``: the token-level equivalents. No token spans both a delimiter and turn text;
    - ``is_spread``: whether the conversation is so long that its windows may span several partitions;
    - ``over_budget``: turns are never truncated or dropped, so one that does not fit alongside the system turn produces
      an oversized window. Tokenizing such a text takes about 12 times its size in memory.

    The latest system turn is retained unless it fills the token budget by itself. Rows are ordered by ``turn`` (nulls
    first), then by role and text, and are not deduplicated. A null role or text is treated as empty. Rows with a null
    ``conv_id`` form one conversation, and empty input produces no windows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        turns_df.sparkSession,
        lambda: Encoder(tokenizer_json, plain_special_tokens=True),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(
            _encode_turns(batches, get_encoder(), template.closing), itemgetter(0)
        )
        windows = (
            (*section_key, window_no, *_build_window_row(repeated_turns, new_turns))
            for section_key, rows in sections
            for window_no, (repeated_turns, new_turns) in enumerate(
                choose_spans(map(itemgetter(1), rows), limits)
            )
        )
        return rows_to_batches(
            windows, _WINDOW_SCHEMA, max(TOKENS_PER_BATCH // limits.tokens, 1)
        )

    role, text = F.col("role"), F.col("text")

    def pack_windows(sorted_df: DataFrame) -> DataFrame:
        return sorted_df.select(
            "conv_id",
            "section",
            "is_context",
            (role == system_role).alias("is_system"),
            role.isin(*target_roles).alias("is_target"),
            template.header(role).alias("header"),
            template.escaped(text).alias("text"),
        ).mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))

    df = turns_df.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    df = df.withColumns({"role": sanitize_text("role"), "text": sanitize_text()})
    is_long = long_conversation_filter(df, limits.section_turns)
    short_df = df if is_long is None else df.where(~is_long)
    sorted_short_df = short_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    sorted_short_df = sorted_short_df.selectExpr(
        "*", "0L AS section", "false AS is_context"
    )
    windows_df = pack_windows(sorted_short_df).withColumn("is_spread", F.lit(False))
    if is_long is not None:
        indexed_df = with_turn_index_by_range(df.where(is_long), "turn", "role", "text")
        long_windows_df = materialize(
            pack_windows(_split_into_sections(indexed_df, limits, role == system_role))
        )
        release(indexed_df)
        windows_df = windows_df.unionByName(
            _renumber_windows(long_windows_df).withColumn("is_spread", F.lit(True))
        )
    return windows_df.drop("section").withColumn(
        "over_budget", F.size("input_ids") > limits.tokens
    )


def extract_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``role`` and ``text`` of the non-repeated turns from a window's text."""
    return F.filter(
        template.turns(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract the unescaped text of each of a window's loss spans."""

    def extract_span(span: Column) -> Column:
        return template.unescaped(
            F.col("text").substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform("loss_spans", extract_span)


def choose_spans(
    turns: Iterable[Turn], limits: WindowLimits
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Yield the repeated turns and the new turns of each window in one conversation.

    Takes the longest span that fits, but ends on a target turn where possible to keep a prompt with its response.
    """
    system_turns: list[Turn] = []
    recent_turns: deque[Turn] = deque(maxlen=limits.history_turns)
    pending: list[Turn] = []

    def update_history(consumed_turns: Iterable[Turn]) -> None:
        for past_turn in consumed_turns:
            recent_turns.append(past_turn)
            if past_turn.is_system:
                system_turns[:] = (
                    [past_turn]
                    if past_turn.end - past_turn.start < limits.tokens
                    else []
                )
                recent_turns.clear()

    turns_read = 0
    for turn in chain(turns, [None]):
        if turn and turn.is_context:
            update_history([turn])
        elif turn:
            pending.append(turn)
            turns_read += 1
        ends_section = turn is None or turns_read % limits.section_turns == 0
        while pending and (
            ends_section or pending[-1].end - pending[0].start > limits.tokens
        ):
            available_tokens = limits.tokens - sum(
                system_turn.end - system_turn.start for system_turn in system_turns
            )
            min_start = max(
                pending[0].start - limits.history_tokens,
                pending[0].end - available_tokens,
            )
            history = [
                past_turn for past_turn in recent_turns if past_turn.start >= min_start
            ]
            count = max(
                bisect_right(
                    pending,
                    (history or pending)[0].start + available_tokens,
                    key=attrgetter("end"),
                ),
                1,
            )
            if count < len(pending):
                count = next(
                    (
                        size
                        for size in range(count, 0, -1)
                        if pending[size - 1].is_target
                    ),
                    count,
                )
            new_turns, pending = pending[:count], pending[count:]
            yield system_turns + history, new_turns
            update_history(new_turns)


def _split_into_sections(
    indexed_df: DataFrame, limits: WindowLimits, is_system: Column
) -> DataFrame:
    """Partition and sort turns by ``section``, prepending copies of the earlier turns that each may need as context."""
    turn_section = F.expr(f"place div {limits.section_turns:d}")
    last_section = F.expr(
        f"(place + {limits.history_turns:d}) div {limits.section_turns:d}"
    )
    turns_df = indexed_df.select(
        "conv_id",
        F.explode(F.sequence(turn_section, last_section)).alias("section"),
        "place",
        "role",
        "text",
    )
    last_system_turn = F.max(F.when(is_system, F.struct("place", "role", "text")))
    system_turns_df = (
        indexed_df.groupBy("conv_id", (turn_section + 1).alias("section"))
        .agg(last_system_turn.alias("system"))
        .withColumn(
            "system",
            F.max("system").over(Window.partitionBy("conv_id").orderBy("section")),
        )
        .select("conv_id", "section", "system.*")
        .where(last_section < F.col("section"))
    )
    partitioned_df = turns_df.unionByName(system_turns_df).repartition(
        "conv_id", "section"
    )
    return partitioned_df.sortWithinPartitions(
        "conv_id", "section", "place"
    ).withColumn("is_context", turn_section < F.col("section"))


def _renumber_windows(windows_df: DataFrame) -> DataFrame:
    """Offset each section's ``window_no`` so that numbering is consecutive across the conversation."""
    join_key = F.struct("conv_id", "section")
    section_offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("section")
    ) - F.col("count")
    offsets_df = (
        windows_df.groupBy("conv_id", "section")
        .count()
        .select(join_key.alias("part"), section_offset.alias("base"))
    )
    numbered_df = windows_df.withColumn("part", join_key).join(
        materialize(offsets_df), "part"
    )
    numbered_df = numbered_df.withColumn("window_no", F.expr("int(base + window_no)"))
    return numbered_df.select(*windows_df.columns).orderBy("conv_id", "window_no")


def _encode_turns(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, closing: str
) -> Iterator[tuple[tuple, Turn]]:
    """Yield ``((conv_id, section), turn)`` per row, tokenizing each block's headers, texts and closings in one call."""
    token_offset = 0
    for block in split_batches_by_bytes(batches, block_bytes=BLOCK_BYTES):
        rows = list(batches_to_rows([block]))
        ids, offsets = encoder.encode(
            pa.array(
                [part for *_, header, text in rows for part in (header, text, closing)]
            )
        )
        ids = ids.astype(np.int32)
        boundaries = offsets.tolist()
        for i, (
            conv_id,
            section,
            is_context,
            is_system,
            is_target,
            header,
            text,
        ) in enumerate(rows):
            start, body_start, body_end, end = boundaries[3 * i : 3 * i + 4]
            body_slices = slice(len(header), len(header) + len(text)), slice(
                body_start - start, body_end - start
            )
            content = header + text + closing, ids[start:end]
            turn = Turn(
                token_offset + start,
                token_offset + end,
                is_system,
                is_target,
                *content,
                *body_slices,
                is_context,
            )
            yield (conv_id, section), turn
        token_offset += boundaries[-1]


def _build_window_row(
    repeated_turns: Sequence[Turn], new_turns: Sequence[Turn]
) -> tuple:
    turns = [*repeated_turns, *new_turns]
    input_ids = np.concatenate([turn.ids for turn in turns])
    char_offsets = accumulate((len(turn.text) for turn in turns), initial=0)
    token_offsets = accumulate((len(turn.ids) for turn in turns), initial=0)
    loss_spans = []
    loss_mask = np.zeros(len(input_ids), bool)
    for turn, char_offset, token_offset in list(
        zip(turns, char_offsets, token_offsets)
    )[len(repeated_turns) :]:
        if turn.is_target:
            loss_spans.append(
                (
                    char_offset + turn.body_chars.start,
                    char_offset + turn.body_chars.stop,
                )
            )
            loss_mask[token_offset:][turn.body_ids] = True
    return (
        len(repeated_turns),
        "".join(turn.text for turn in turns),
        loss_spans,
        input_ids,
        loss_mask,
    )
