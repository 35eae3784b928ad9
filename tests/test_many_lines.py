"""Test that invalid-line detection scales its partition count with input size, with few or many duplicate keys."""

import pytest

from gapcube.sources import snapshot_files
from tests.support import lines_of, collect_sorted


@pytest.mark.parametrize(
    "repeats", [20, 300], ids=["few repeated keys", "many repeated keys"]
)
def test_find_invalid_lines_uses_bounded_partition_sizes(
    spark, rows_per_task, monkeypatch, repeats
):
    partition_counts = []
    original_materialize = snapshot_files.materialize_counting

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(snapshot_files, "materialize_counting", record_partition_count)
    # Synthetic lines, some deliberately malformed. The ids overlap the line numbers to catch join key collisions.
    qids = range(600, 1200)
    lines = [(f"{qid},701,1950,1", None) for qid in qids]
    lines += (
        [("7,x,1950,1", "bad_value")]
        + [("07,701,1950,1", "repeated_key")] * 200
        + [("", "bad_key")] * 100
    )
    lines += [(f"{qid},702", "repeated_key") for qid in qids[:repeats]] + [
        ("8,701", "field_count")
    ]
    invalid_df = snapshot_files.find_invalid_lines(
        lines_of(spark, "parsed/20240429/human.csv", [text for text, _ in lines])
    )
    expected = [
        (line_no, *line) for line_no, line in enumerate(lines, start=1) if line[1]
    ]
    assert collect_sorted(invalid_df, "line_no", "line_text", "problem") == expected
    assert partition_counts[0] * rows_per_task >= len(lines)
