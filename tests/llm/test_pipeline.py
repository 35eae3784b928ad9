"""End-to-end tests for the corpus pipeline. The insults and the benchmark question are synthetic test data."""

import random
from collections import Counter
from itertools import accumulate

from tokenizers import Tokenizer

import corpus_pipeline
from gapcube.llm.queries import read_table, get_tokenizer_path
from gapcube.scratch import materialize
from gapcube.session import create_small_df
from tests.llm.corpus import documents, random_text

SCHEMA = "doc_id long, text string, source string"
QUESTION = "Which of the seven rivers runs past the mill at Oldmarket?"


def write_corpus(spark, folder, rows, labels) -> str:
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    texts = {
        i: random_text(rng, 60) + " snorgle you dribbet" * (i % 5 == 0)
        for i in range(300)
    }
    texts |= {
        301: texts[1].replace("a", "A"),
        302: f"{random_text(rng, 20)} {QUESTION}",
    }
    texts |= {303: None, 304: "", None: "no id"}
    rows = [
        (doc_id, text, rng.choice(["a", "b", None])) for doc_id, text in texts.items()
    ]
    folder = write_corpus(
        spark, tmp_path, [*rows, rows[2]], [(i, int(i % 5 == 0)) for i in range(250)]
    )

    docs, removed = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == before.dtypes
        removed[name] = Counter(row.doc_id for row in before.collect()) - Counter(
            row.doc_id for row in docs.collect()
        )
    assert set(removed["toxicity"]) == set(range(0, 300, 5))
    assert removed["near_duplicates"] == {2: 1, 301: 1, 304: 1} and removed[
        "decontamination"
    ] == {302: 1}
    doc_counts = Counter(row.doc_id for row in docs.collect())
    assert max(doc_counts.values()) == 2 and 1.45 < doc_counts.total() / 242 < 1.55

    output_rows = sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda row: row.start
    )
    assert Counter(row.doc_id for row in output_rows) == doc_counts
    assert [row.start for row in output_rows] == list(
        accumulate((row.n_tokens for row in output_rows[:-1]), initial=0)
    )


def test_long_documents_are_processed_without_truncation(spark, tmp_path):
    rng = random.Random(15)
    clean = random_text(rng, 400_000)
    contaminated = f"{random_text(rng, 400_000)} {QUESTION}"
    rows = [(1, clean, "a"), (2, clean, "a"), (3, contaminated, "a")]
    output_rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, 0)])
    ).collect()
    ids = (
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        .encode(clean, add_special_tokens=False)
        .ids
    )
    assert {(row.doc_id, row.n_tokens) for row in output_rows} == {(1, len(ids) + 1)}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
