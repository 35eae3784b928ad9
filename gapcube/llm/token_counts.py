"""Compute the exact token count of every prefix of a text, using dynamic programming over a BPE vocabulary.

A token sequence is a text's BPE encoding if and only if each adjacent pair, encoded alone, yields that same pair.
The last token of a prefix is therefore the unique vocabulary suffix that forms a valid pair with the last token of
the preceding prefix, and its count is that prefix's count plus one. Truncating the full encoding gives different
counts, because a prefix that ends mid-token encodes differently. Once the counts are stored, token budget queries
need no tokenizer.
"""

from array import array
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gapcube.llm.batches import ChunkCache, lengths_to_offsets, split_batches_by_bytes
from gapcube.llm.columns import sanitize_text

# SentencePiece encodes a space as this character, and treats the character itself as a space.
SPACE_MARKER = "\u2581"

CACHE_BYTES = 48 << 20
MAX_CACHED_PAIRS = 500_000

# Distinguishes a plain BPE model from one that normalises whitespace or Unicode, or that lacks byte fallback.
_PROBE_TEXT = "  Unbelievably  ﬁne\tＡ naïve\r\n<s>𓀀𓀁 tokenization, 12345... "


class PrefixCounter:
    """Computes prefix token counts for a SentencePiece BPE model with byte fallback and no input normalisation."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        # Token 0 is an empty sentinel, used at the start of a text and after an out-of-vocabulary character.
        self._tokens = [
            "",
            *(
                processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
                for token_id in regular_ids
            ),
        ]
        self._suffixes = ahocorasick.Automaton()
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for token_index, token in enumerate(self._tokens[1:], start=1):
            self._suffixes.add_word(token, (token_index, len(token)))
        self._suffixes.make_automaton()
        vocab_bytes = np.frombuffer(
            b"\xff".join(token.encode() for token in self._tokens), np.uint8
        )
        self._may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        alphabet = set("".join(self._tokens))
        self._barrier = next(
            char for char in map(chr, count(1)) if char not in alphabet
        )
        self._barrier_tokens = len(processor.encode(self._barrier))
        self._fits: dict[int, bool] = {}
        self._steps = ChunkCache(self._cuts, self._chunk_steps, CACHE_BYTES)

    def check(self) -> None:
        """Raise ``ValueError`` if the computed counts differ from SentencePiece's on a probe text."""
        expected = [
            len(self._library.encode(_PROBE_TEXT[:length]))
            for length in range(len(_PROBE_TEXT) + 1)
        ]
        if self.tables(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                "prefix counts need a SentencePiece BPE model with byte fallback and no normalisation"
            )

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the n + 1 prefix token counts for each text of n characters."""
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        # The model prepends a space to every non-empty text. That position holds the count of the empty prefix.
        deltas, offsets = self._steps(pc.binary_join_element_wise("", normalized, " "))
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points. No merge can span two characters that are never adjacent in a token."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _chunk_steps(self, chunks: pa.Array) -> pa.LargeListArray:
        """Return the token count delta for each character of each chunk. A merge can make a delta negative."""
        deltas = array("h")
        for chunk in chunks.to_pylist():
            self._solve(chunk, deltas)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(pc.utf8_length(chunks).to_numpy()),
            np.array(deltas, np.int16),
        )

    def _solve(self, chunk: str, deltas: array) -> None:
        pair_cache = self._fits
        vocab_size = len(self._tokens)
        last_tokens = [0] * (len(chunk) + 1)
        token_lengths = [0] * len(chunk)
        for end, (token, length) in self._suffixes.iter(chunk):
            if not token_lengths[end]:
                pair_key = last_tokens[end + 1 - length] * vocab_size + token
                is_valid = pair_cache.get(pair_key)
                if is_valid or (is_valid is None and self._learn(pair_key)):
                    last_tokens[end + 1], token_lengths[end] = token, length
        counts = [0]
        for char, length in zip(chunk, token_lengths):
            total = counts[-length] + 1 if length else counts[-1] + len(char.encode())
            deltas.append(total - counts[-1])
            counts.append(total)

    def _learn(self, pair_key: int) -> bool:
        """Return whether two concatenated tokens encode back to the same pair, and cache the result."""
        if len(self._fits) >= MAX_CACHED_PAIRS:
            self._fits.clear()
        tokens = [
            self._tokens[index].replace(" ", SPACE_MARKER)
            for index in divmod(pair_key, len(self._tokens))
            if index
        ]
        encoded = self._library.encode(self._barrier + "".join(tokens), out_type=str)
        is_valid = self._fits[pair_key] = encoded[self._barrier_tokens :] == tokens
        return is_valid


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (the UTF-8 size of ``text``) and the ``prefix_tokens`` array for every row.

    Element i of the array is the SentencePiece token count of the first i characters, excluding BOS and EOS
    tokens. Null and empty texts yield ``[0]``. Duplicate rows and rows with a null id are preserved, and empty
    input gives empty output. Long texts are not truncated and need about 20 times their size in memory.
    The model is read on the driver and shipped in the task closure; its size is bounded by its vocabulary.
    """
    model_proto = Path(model_path).read_bytes()
    PrefixCounter(model_proto).check()

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model_proto)
        for batch in split_batches_by_bytes(batches):
            byte_lengths = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_lengths,
                    "prefix_tokens": counter.tables(batch["text"]),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        count_prefix_tokens, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def total_tokens(prefix_counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_counts, -1).cast("long")


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    return F.get(
        prefix_counts, F.least(F.lit(n_chars), F.size(prefix_counts) - 1)
    ).cast("long")


def longest_prefix_within(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix that encodes to at most ``budget`` tokens.

    Counts are not monotonic, so every position is checked.
    """
    valid_lengths = F.transform(
        prefix_counts, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
    )
    return (
        F.when(total_tokens(prefix_counts) <= budget, F.size(prefix_counts) - 1)
        .otherwise(F.array_max(valid_lengths))
        .cast("long")
    )
