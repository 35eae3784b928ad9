import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from gapcube.llm import mixing
from gapcube.llm.mixing import round_robin_weights, weights_by_name, plan_mix
from gapcube.llm.queries import source_mix
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted

SCHEMA = "doc_id long, text string, source string"


def reference_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    remaining_budget, targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_on_target(allocation, rows) -> None:
    assert len(allocation) == len(rows)
    assert {row.source: row.target for row in allocation} == pytest.approx(
        reference_targets(rows)
    )
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in allocation if row.source == source]
        copies = {row.copies for row in source_rows}
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(copies) <= min(2, min(copies) + 1) and source_rows[
            0
        ].source_size == sum(row.size for row in source_rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "～", "\U0001f600", "", None, None]
    regular_rows = [
        (doc_id, random_text(rng, rng.randrange(200)), rng.choice(sources))
        for doc_id in range(900)
    ]
    return [
        *regular_rows,
        *((*row, "odd") for row in edge_case_rows()),
        (901, None, "wordless"),
    ]


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, rows, monkeypatch
):
    docs_df = documents(spark, rows, SCHEMA)
    mix = plan_mix(docs_df, round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2)
    allocation = mix.allocation().collect()
    assert_on_target(allocation, rows)
    expected = sort_rows(
        (row.doc_id, row.source) for row in allocation for _ in range(row.copies)
    )
    assert (
        mix.documents().columns == docs_df.columns
        and collect_sorted(mix.documents(), "doc_id", "source") == expected
    )

    monkeypatch.setattr(mixing, "BAND_SHIFT", 60)
    reordered_df = documents(spark, rows[::-1], SCHEMA, partitions=5)
    salted_mix = plan_mix(
        reordered_df,
        round_robin_weights([5, 2, 1]),
        budget=1.5,
        max_epochs=2,
        broadcast_bytes=0,
    )
    assert collect_sorted(salted_mix.documents(), "doc_id", "source") == expected


def test_budget_exceeding_epoch_caps_is_left_unallocated(spark):
    docs_df = documents(
        spark, [(1, "a b", "wanted"), (2, "c", "wanted"), (3, "d e f", "other")], SCHEMA
    )
    allocation_df = plan_mix(
        docs_df, weights_by_name({"wanted": 1}), budget=10, max_epochs=3
    ).allocation()
    assert collect_sorted(allocation_df, "doc_id", "target", "copies") == [
        (1, 9, 3),
        (2, 9, 3),
        (3, 0, 0),
    ]


def test_empty_table_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, [], SCHEMA), round_robin_weights([1]))
    assert mix.allocation().isEmpty() and mix.documents().isEmpty()


def test_query_reports_sampled_word_counts(spark, medium_dir):
    actual = source_mix(spark, medium_dir).collect()
    assert_on_target(
        actual, read_table_rows(medium_dir, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies for row in actual)
