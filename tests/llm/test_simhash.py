import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gapcube.llm.queries import simhash_groups
from gapcube.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
)
from gapcube.session import create_small_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(fingerprints, radius: int = 3) -> dict[int, frozenset]:
    return find_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= radius
        ],
    )


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups([value for _, value in fingerprints])
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            d,
            value,
            min((o for o, v in rows_with_id if v in groups[value]), default=None),
        )
        for d, value in fingerprints
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    words = random_text(rng, 600).split()
    mutated_texts = []
    for _ in range(40):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        mutated_texts.append(" ".join(words))
    texts = [
        *mutated_texts,
        *["One hot TEXT", "one\thot text "] * 20,
        "two words",
        *(random_text(rng, 30) for _ in range(20)),
    ]
    return [*zip(rng.sample(range(-50, 500), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


def test_refined_masks_cover_free_bits_and_bound_bucket_size():
    for mask in covering_masks(3):
        refined_masks = covering_masks(3, mask)
        assert min(map(int.bit_count, refined_masks)) >= 48
        for bits in combinations([bit for bit in range(64) if not mask >> bit & 1], 3):
            assert any(
                not refined_mask & sum(1 << bit for bit in bits)
                for refined_mask in refined_masks
            )


@pytest.mark.parametrize("split_above", [1, 2048])
def test_edges_yield_same_components_as_brute_force(spark, split_above):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**64 - 1] * 30 + [0]
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for c in centres * 8
    }
    signed_rows = [
        (value,)
        for value in np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    ]
    edges = build_fingerprint_edges(
        create_small_df(spark, signed_rows, "fingerprint long"), split_above=split_above
    ).collect()
    assert find_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == brute_force_groups(fingerprints)


def test_groups_match_brute_force(spark, rows):
    actual = [
        (d, value % 2**64, min_id)
        for d, value, min_id in near_duplicates(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected_rows(rows))
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 10


def test_deduplication_keeps_only_lowest_id_per_group(spark, rows):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    expected = expected_rows(rows)
    groups = brute_force_groups([value for _, value, _ in expected])
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        {groups[value]: (min_id,) for _, value, min_id in expected}.values()
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_returns_hex_fingerprints(spark, small_dir):
    expected = expected_rows(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert collect_sorted(simhash_groups(spark, small_dir)) == sorted(
        (d, f"{v:016x}", min_id) for d, v, min_id in expected
    )
