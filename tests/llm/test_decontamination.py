import os
import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from gapcube.llm import cgk, shared_text
from gapcube.llm.cgk import TextNormalizer, WindowIndex, to_code_points
from gapcube.llm.decontamination import (
    drop_contaminated,
    tune_search_params,
    find_leaks,
    find_skipped_items,
)
from gapcube.llm.edit_distance import boundary_edit_distance, substring_edit_distance
from gapcube.llm.queries import benchmark_leaks
from gapcube.session import create_small_df
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted

# Synthetic instruction used as a common prefix for many benchmark items.
PREAMBLE = "read the following question carefully and answer it with exactly one of the options"


def reference_edit_distance(pattern: str, text: str, whole: bool = False) -> int:
    row = [j * whole for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1] if whole else min(row)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def add_typos(item: str, count: int, rng: random.Random) -> str:
    for _ in range(count):
        pos = rng.randrange(len(item))
        item = item[:pos] + rng.choice(["", "q", "q" + item[pos]]) + item[pos + 1 :]
    return item


@settings(database=None, deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(database=None, deadline=None)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.text("ab", min_size=12),
    st.sets(st.integers(0, 12)).map(sorted),
)
def test_boundary_edit_distance_matches_reference(pattern, text, boundaries):
    substrings = [
        "",
        *(
            text[start:end]
            for start, end in combinations_with_replacement(boundaries, 2)
        ),
    ]
    assert boundary_edit_distance(pattern, text, boundaries) == min(
        reference_edit_distance(pattern, substring, whole=True)
        for substring in substrings
    )


def test_finds_edited_copies_at_target_recall_with_exact_distance(spark):
    rng = random.Random(4)
    normalizer = TextNormalizer()
    items = [normalizer.text(random_text(rng, rng.randint(12, 30))) for _ in range(40)]
    rows = [
        (
            doc_id,
            f"{random_text(rng, 4)}{add_typos(item, len(item) * (doc_id // 40) // 30, rng)} {random_text(rng, 4)}",
        )
        for doc_id, item in enumerate(items * 6)
    ]
    distances = {
        (n, n % 40): reference_edit_distance(items[n % 40], normalizer.text(text))
        for n, text in rows
    }
    expected = {
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 10
    }
    leaks_df = find_leaks(
        documents(spark, rows), make_benchmark_df(spark, list(enumerate(items)))
    )
    found = set(collect_sorted(leaks_df, "doc_id", "item_id", "edits"))
    assert (
        found <= expected
        and len(expected) < len(rows)
        and len(found) >= 0.95 * len(expected)
    )
    assert {row for row in expected if row[2] == 0} <= found


@pytest.mark.parametrize(("every", "recall"), [(13, 1), (12, 1), (10, 0.95)])
def test_finds_short_and_long_items_with_evenly_spaced_edits(spark, every, recall):
    # The items and their corrupted copies are synthetic.
    rng = random.Random(every)
    lengths = (17, 20, 45, 120, 400)
    items = [
        TextNormalizer().text(random_text(rng, 150))[: length - 1] + "x"
        for length in lengths * 40
    ]
    copies = [
        "".join(char if pos % every else "7" for pos, char in enumerate(item, start=1))
        for item in items
    ]
    docs_df = documents(
        spark, [(i, f"before {copy} after") for i, copy in enumerate(copies)]
    )
    found = set(
        collect_sorted(
            find_leaks(docs_df, make_benchmark_df(spark, list(enumerate(items)))),
            "doc_id",
            "item_id",
            "edits",
        )
    )
    for length in lengths:
        expected = {
            (i, i, length // every)
            for i, item in enumerate(items)
            if len(item) == length
        }
        assert len(found & expected) >= recall * len(expected) > 0


@pytest.mark.parametrize("rate", [0, 0.02, 0.1, 0.2, 0.4])
def test_window_selection_covers_every_copy_within_edit_limit(monkeypatch, rate):
    # Force the CGK walks to collide, so only window selection can cause a miss. The copies are synthetic.
    monkeypatch.setattr(
        WindowIndex,
        "_keys",
        lambda self, symbols, starts, openings, size: openings[:, None],
    )
    rng = random.Random(5)
    for _ in range(300):
        item = random_text(rng, 60)[: rng.randint(16, 120)]
        copy = add_typos(item, int(rate * len(item)), rng)
        code_points = np.frombuffer(copy.encode("utf-32-le"), "<u4")
        found = WindowIndex([item], rate, 12, 1, seed=1).find(
            code_points, np.array([0, len(copy)])
        )
        assert found == {(0, 0): substring_edit_distance(item, copy)}


@pytest.mark.parametrize("slice_bytes", [50_000, 10**9])
def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark, slice_bytes):
    question = "Which of the seven rivers runs past Oldmarket?"
    cjk_question = "这是一个没有空格的虚构测试问题请回答它"
    items = [
        (1, question),
        (2, question),
        (3, cjk_question),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, "y" * 40),
    ]
    contaminated = [
        (1, "so: WHICH of the “seven”\n rivers runs past oldmarket!!"),
        (2, f"前文{cjk_question}后文"),
        (3, "y" * 9000),
    ]
    clean = [(4, question[:25]), (5, question[25:]), *edge_case_rows()]
    docs_df = documents(spark, [*contaminated, contaminated[0], *clean], partitions=1)
    benchmark_df = make_benchmark_df(spark, items)
    leaks = collect_sorted(
        find_leaks(docs_df, benchmark_df, slice_bytes=slice_bytes),
        "doc_id",
        "item_id",
        "edits",
    )
    assert leaks == [
        (1, 1, 0),
        (1, 1, 0),
        (2, 3, 0),
        (3, None, 0),
        (9003, 6, 0),
        (9003, 6, 0),
    ]
    decontaminated_df = drop_contaminated(
        docs_df, benchmark_df, slice_bytes=slice_bytes
    )
    assert decontaminated_df.columns == docs_df.columns and collect_sorted(
        decontaminated_df, "doc_id", "text"
    ) == sort_rows(clean)


def test_short_items_match_on_word_boundaries_including_symbols(spark):
    # The questions and documents are synthetic.
    items = [
        "哪一条河流经过虚构的旧市场小镇？",
        "E = mc²",
        "Who built Orm?",
        "Define blorp",
        "∀∃¬⊢⊥",
        "yes",
        "1984",
        "n/a",
    ]
    contaminated = list(
        enumerate(
            [
                "问哪一条河流经过虚构的旧市场小镇呢",
                "so e=mc2.",
                "WHO built\n“Orm”",
                "(define blorp)",
                "a ∀∃¬⊢⊥",
            ]
        )
    )
    clean = list(
        enumerate(
            ["who built Ormond?", "redefine blorp", "e + mc2", "yes, 1984, n/a", None],
            start=10,
        )
    )
    docs_df = documents(spark, contaminated + clean, partitions=1)
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    leaks = collect_sorted(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "edits"
    )
    assert leaks == [
        *((n, n, 0) for n, _ in contaminated),
        (13, 5, 0),
        (13, 6, 0),
        (13, 7, 0),
    ]
    assert (
        collect_sorted(drop_contaminated(docs_df, benchmark_df), "doc_id", "text")
        == clean
    )


def test_every_item_is_searched_at_the_edit_rate_or_reported_as_skipped(spark, caplog):
    # The items and their misspelled copies are synthetic.
    items = [
        "speed of light",
        "Canberra",
        "Ag2SO4",
        "New York",
        "x^2+y^2=z^2",
        "B",
        None,
        " ？… ",
    ]
    leaks_by_text = {
        "the speed of lignt": [(0, 1)],
        "peed-of-light travel": [(0, 1)],
        "speed of lightning, Canbera": [],
        "Canberra (Ag2SO4) in new-york": [(1, 0), (2, 0), (3, 0)],
        "so x^2 - y^2 = z^2": [(4, 1)],
        "plan b": [(5, 0)],
    }
    docs_df = documents(spark, list(enumerate(leaks_by_text)), partitions=1)
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    expected = [
        (doc_id, *leak)
        for doc_id, leaks in enumerate(leaks_by_text.values())
        for leak in leaks
    ]
    assert (
        collect_sorted(find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "edits")
        == expected
    )
    assert (
        collect_sorted(drop_contaminated(docs_df, benchmark_df), "doc_id")
        == [(2,), (5,)]
        and "3 distinct" in caplog.text
    )
    assert collect_sorted(find_skipped_items(benchmark_df)) == [
        (5, "B", 1),
        (6, None, 0),
        (7, " ？… ", 0),
    ]
    assert collect_sorted(find_skipped_items(benchmark_df, min_chars=1), "item_id") == [
        (6,),
        (7,),
    ]


def test_candidate_count_is_bounded_when_items_share_a_preamble(medium_dir):
    rng = random.Random(6)
    normalizer = TextNormalizer()
    words = normalizer.text(
        " ".join(
            text for (text,) in read_table_rows(medium_dir, "documents", "text")[:200]
        )
    ).split()

    def make_sentence(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(min_words, max_words)))

    items = [f"{PREAMBLE} {make_sentence(12, 24)}" for _ in range(20_000)]
    docs_with_preamble = normalizer.codes(
        [
            f"{make_sentence(90, 110)} {PREAMBLE} {make_sentence(90, 110)}"
            for _ in range(50)
        ]
    )
    for num_items in (200, 20_000):
        index = WindowIndex(
            items[:num_items],
            0.1,
            *tune_search_params(items[:num_items], 0.1, 0.95, seed=1),
            seed=1,
        )
        preamble_collisions = index.collisions(
            *normalizer.codes(
                [f"{PREAMBLE} {make_sentence(12, 24)}" for _ in range(50)]
            )
        )
        assert (
            len(preamble_collisions) <= 5 * 50 and index.find(*docs_with_preamble) == {}
        )
    # Half of the synthetic copies have all their edits outside the preamble.
    parts = [
        (item[:split_pos], item[split_pos:], len(item) // 10)
        for item, split_pos in zip(items, [0, len(PREAMBLE)] * 100)
    ]
    copies = [head + add_typos(tail, edits, rng) for head, tail, edits in parts]
    expected = {
        (i, i): reference_edit_distance(items[i], copy) for i, copy in enumerate(copies)
    }
    found = index.find(*to_code_points(copies))
    assert found.items() <= expected.items() and len(found) >= 0.95 * len(expected)


@pytest.mark.parametrize("seed", range(6))
def test_splitting_shared_text_preserves_all_matches(monkeypatch, seed):
    # With the CGK walks forced to collide, the result must match brute force. The items and copies are synthetic.
    monkeypatch.setattr(
        WindowIndex,
        "_keys",
        lambda self, symbols, starts, openings, size: openings[:, None],
    )
    for name, value in {
        "MANY_HITS": 4,
        "PLACES_PER_STEP": 700,
        "POSTINGS_PER_STEP": 30,
    }.items():
        monkeypatch.setattr(shared_text, name, value)
    monkeypatch.setattr(cgk, "HOT_PIECES", 5)
    rng = random.Random(seed)
    rate = [0, 0.05, 0.1, 0.1, 0.2, 0.3][seed]
    templates = [
        PREAMBLE[:50] + " {}",
        "{} " + PREAMBLE[50:],
        "0 " * 30 + "{}" + " 0" * 5,
    ]
    items = [
        rng.choice(templates).format(random_text(rng, rng.choice([1, 2, 5, 12, 20])))
        for _ in range(36)
    ]
    texts = [
        (
            random_text(rng, rng.randrange(3))
            + add_typos(item, int(rate * len(item)), rng)
        )
        * rng.randint(1, 3)
        for item in items
    ]
    distances = {
        (row, n): substring_edit_distance(item, text)
        for row, text in enumerate(texts)
        for n, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= int(rate * len(items[pair[1]]))
    }
    assert (
        len(expected) >= len(items)
        and WindowIndex(items, rate, 12, 1, seed=1).find(*to_code_points(texts))
        == expected
    )


def test_candidate_count_does_not_scale_with_repeated_run_length():
    items = [
        "the first row is " + "0 " * 40 + "so what is the rank of the matrix",
        "7" * 60,
    ]
    index = WindowIndex(items, 0.1, 9, 16, seed=1)
    runs = [
        TextNormalizer().codes(["0 " * size, "7" * size, f"{'0 ' * size}{items[0]}"])
        for size in (1000, 100_000)
    ]
    short_run_count, long_run_count = (
        len(list(index._candidates(*codes))) for codes in runs
    )
    assert long_run_count <= 1.2 * short_run_count and index.find(*runs[1]) == {
        (1, 1): 0,
        (2, 0): 0,
    }


def test_indexes_are_built_on_executors_and_broadcast_one_slice_at_a_time(
    spark, monkeypatch
):
    items = [(i, random_text(random.Random(i), 8)) for i in range(6)]
    docs_df = documents(spark, items, partitions=1)
    benchmark_df = make_benchmark_df(spark, items)
    events = []
    original_broadcast = spark.sparkContext.broadcast
    original_destroy = Broadcast.destroy
    driver_pid = os.getpid()
    original_init = WindowIndex.__init__

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("an index was built outside a task")
        original_init(*args)

    monkeypatch.setattr(WindowIndex, "__init__", init_on_executor_only)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: events.append("load") or original_broadcast(value),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast_var: events.append("free") or original_destroy(broadcast_var),
    )
    leaks_df = find_leaks(docs_df, benchmark_df, slice_bytes=50_000)
    assert events == ["load", "free", "load", "free", "load"]
    assert collect_sorted(leaks_df, "doc_id", "item_id") == [(i, i) for i, _ in items]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert find_leaks(
        documents(spark, []),
        make_benchmark_df(spark, [(1, "a question that is long enough")]),
    ).isEmpty()


def test_higher_edit_rate_selects_more_expensive_search_params():
    items = [random_text(random.Random(seed), 20) for seed in range(30)]
    low_rate_params, high_rate_params = (
        tune_search_params(items, rate, 0.95, seed=1) for rate in (0.02, 0.2)
    )
    assert (
        high_rate_params[0] < low_rate_params[0]
        and high_rate_params[1] > low_rate_params[1]
    )


def test_benchmark_leaks_finds_exactly_the_documents_containing_an_item(
    spark, medium_dir
):
    normalizer = TextNormalizer()
    items = [
        (item_id, normalizer.text(text))
        for item_id, text in read_table_rows(medium_dir, "benchmark", "item_id", "text")
    ]
    docs = [
        (doc_id, normalizer.text(text))
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    )
    assert (
        expected
        and collect_sorted(benchmark_leaks(spark, medium_dir), "doc_id", "item_id")
        == expected
    )


def test_benchmark_leaks_finds_edited_copies(spark, medium_dir, tmp_path):
    # Each synthetic document is an item with the maximum allowed number of typos, placed between two corpus texts.
    rng = random.Random(8)
    normalizer = TextNormalizer()
    items = {
        item_id: normalizer.text(text)
        for item_id, text in read_table_rows(medium_dir, "benchmark", "item_id", "text")
    }
    texts = [
        normalizer.text(text)
        for (text,) in read_table_rows(medium_dir, "documents", "text")[:100]
    ]
    clean = [text for text in texts if not any(item in text for item in items.values())]
    docs = [
        (n, add_typos(item, len(item) // 10, rng).join(rng.sample(clean, 2)))
        for n, item in items.items()
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "benchmark.parquet").symlink_to(f"{medium_dir}/benchmark.parquet")
    distances = [
        (n, n, len(items[n]), substring_edit_distance(items[n], normalizer.text(text)))
        for n, text in docs
    ]
    expected = {row for row in distances if row[3] <= row[2] // 10}
    found = set(collect_sorted(benchmark_leaks(spark, str(tmp_path))))
    assert found <= expected and len(found) >= 0.95 * len(expected) > 0.9 * len(items)
