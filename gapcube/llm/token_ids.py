"""Encode texts with a ``tokenizers`` JSON file, matching that library's ids exactly while caching repeated words."""

import os
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gapcube.llm.batches import (
    ChunkCache,
    lengths_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)

# Concatenate up to this many uncached chunks per call, since the call overhead costs as much as encoding a word.
CHUNKS_PER_CALL = 200
CACHE_BYTES = 9 << 20


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    A byte-level BPE tokenizer never merges across a word boundary, so its texts are encoded word by word
    through a cache. Other tokenizers encode each text in full. With ``plain_special_tokens``, special token
    strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_special_tokens: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain_special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = self._encode_whole
        if _is_plain_byte_level_bpe(self._tokenizer):
            self._prepare_cache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        return self._encode(texts)

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def _prepare_cache(self) -> None:
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[0x21:, list(b" \t\r\n")] = True
        self._may_cut[
            np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
        ] = True
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            content = list(added_token.content.encode())
            self._token_bytes[token_id] = len(content)
            self._may_cut[content[:-1], content[1:]] = False
        self._encode = ChunkCache(self._cuts, self._encode_chunks, CACHE_BYTES)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: whitespace after non-whitespace, or punctuation after an ASCII letter."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3. Never split after these.
        is_boundary[2:] &= data[:-2] != 0xC2
        is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        return is_boundary

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode chunks together where they meet at a valid split point, then assign ids to chunks by byte offset."""
        data, offsets = to_utf8_buffers(chunks)
        is_group_boundary = ~np.append(self._cuts(data), False)[offsets]
        is_group_boundary[::CHUNKS_PER_CALL] = True
        ids, _ = self._encode_whole(from_utf8_buffers(data, offsets[is_group_boundary]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer, which maps every input byte to exactly one token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
