import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gapcube.llm import token_ids
from gapcube.llm.queries import token_budgets, token_file_digests, get_tokenizer_path
from gapcube.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
)
from gapcube.llm.token_files import TokenPart, read_token_files, write_token_files
from gapcube.llm.token_ids import Encoder
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Fragments that could cause a tokenizer to merge tokens across a split boundary.
TEXT_FRAGMENTS = [
    " ",
    " ",
    "   ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x00",
    "\x85",
    " ",
    " ",
    "　",
    "▁",
    "'",
]
TEXT_FRAGMENTS += [
    "'s",
    "'ll",
    ".",
    ",",
    ");",
    "the",
    "inter",
    "national",
    "a",
    "aaa",
    "é",
    "ß",
    "à",
    "12",
    "中文",
    "\U00013000",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
    "<s>",
    "</s>",
    "<0x41>",
    "�",
    "é",
]


def edge_case_texts(count: int) -> list[str]:
    rng = random.Random(6)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def reference_token_ids(text: str | None, tokenizer: Tokenizer) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_bpe() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def piece_bpe() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE))


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHE_BYTES", 200_000)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = pa.array(["", "", *edge_case_texts(8000)])
    for batch in (
        texts[:2],
        *(texts[start : start + 500] for start in range(0, len(texts), 500)),
    ):
        ids, offsets = encoder.encode(batch)
        expected = [reference_token_ids(text, tokenizer) for text in batch.to_pylist()]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, byte_bpe, end_id, id_bytes
):
    rng = random.Random(7)
    rows = [
        *((doc_id, random_text(rng, 9)) for doc_id in rng.sample(range(-99, 99), 60)),
        *edge_case_rows(),
    ]
    folder = tmp_path / "token files"
    manifest = write_token_files(
        documents(spark, rows),
        str(folder),
        get_tokenizer_path(BYTE_BPE),
        end_id,
        parts=4,
    )
    # Simulate an orphaned file left by a failed task attempt.
    (folder / "part-000000-lost.ids").write_bytes(b"\1")
    loaded_rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    decoded = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, [*reference_token_ids(text, byte_bpe), end_id])
        for doc_id, text in rows
    )
    assert [row.doc_id for row in loaded_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in loaded_rows] == list(
        accumulate((len(ids) for _, ids in decoded[:-1]), initial=0)
    )

    parts = sorted(manifest.collect())
    flat_ids = np.concatenate(
        [np.memmap(folder / f"{part.name}.ids", f"<u{id_bytes}", "r") for part in parts]
    )
    assert len(parts) == 4 and flat_ids.tolist() == [
        token for _, ids in decoded for token in ids
    ]
    with TokenPart(folder.as_uri(), parts[0].name, id_bytes) as first_part:
        assert first_part[1].tolist() == decoded[1][1]


def test_empty_input_writes_no_parts_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(BYTE_BPE),
        2,
    )
    assert (
        write_token_files(*args).isEmpty()
        and read_token_files(spark, args[1]).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_digest_query_matches_reference_tokenizer(spark, medium_dir, byte_bpe):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*reference_token_ids(text, byte_bpe), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(token_file_digests(spark, medium_dir)) == expected


def test_prefix_counts_match_encoding_each_prefix_separately(piece_bpe):
    texts = [
        *edge_case_texts(3000),
        " " * 70,
        "a" * 70,
        "=" * 70,
        random_text(random.Random(8), 100),
    ]
    counter = PrefixCounter(Path(get_tokenizer_path(PIECE_BPE)).read_bytes())
    prefix_counts = counter.tables(pa.array(texts)).to_pylist()
    assert prefix_counts == [
        [len(piece_bpe.encode(text[:length])) for length in range(len(text) + 1)]
        for text in texts
    ]
    assert any(counts != sorted(counts) for counts in prefix_counts)


def test_prefix_token_counts_handles_edge_case_rows(spark, piece_bpe):
    counts_df = prefix_token_counts(
        documents(spark, edge_case_rows()), get_tokenizer_path(PIECE_BPE)
    )
    expected = [
        (d, len((text or "").encode()), len(piece_bpe.encode(text or "")))
        for d, text in edge_case_rows()
    ]
    assert collect_sorted(
        counts_df.withColumn("prefix_tokens", total_tokens(F.col("prefix_tokens")))
    ) == sort_rows(expected)
    assert prefix_token_counts(
        documents(spark, []), get_tokenizer_path(PIECE_BPE)
    ).isEmpty()


def test_token_budget_lookups_use_prefix_counts(spark):
    prefix_counts = F.lit([0, 1, 2, 3, 2, 3, 4])
    lookups = [longest_prefix_within(prefix_counts, budget) for budget in (0, 2, 9)]
    lookups += [tokens_in_prefix(prefix_counts, n) for n in (3, 99)]
    assert tuple(spark.range(1).select(*lookups).first()) == (0, 4, 6, 3, 4)


def test_budget_query_matches_reference_tokenizer(spark, medium_dir, piece_bpe):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    actual = collect_sorted(token_budgets(spark, medium_dir))
    token_counts = {
        doc_id: len(piece_bpe.encode(text)) for doc_id, text in texts.items()
    }
    assert [row[:4] for row in actual] == sorted(
        (d, len(texts[d].encode()), n, n > 4096) for d, n in token_counts.items()
    )
    for doc_id, *_, prefix_length in (row for row in actual if row[3]):
        within_budget, over_budget = piece_bpe.encode(
            [texts[doc_id][:prefix_length], texts[doc_id][: prefix_length + 1]]
        )
        assert len(within_budget) <= 4096 < len(over_budget)
