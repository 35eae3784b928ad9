"""Test queries over more fills than fit in one bitmask, with ids that are negative, sparse and not in date order."""

import random
from datetime import date, timedelta

import pytest

from gapcube.operators.history import TRANSITIONS_PER_BLOCK
from gapcube.queries import (
    metrics,
    metrics_sql,
    reports,
    reports_sql,
    snapshots,
    snapshots_sql,
)
from tests.support import assert_matches_sql, make_fill_row, write_tables


@pytest.fixture(
    scope="module", params=[TRANSITIONS_PER_BLOCK, 2 * TRANSITIONS_PER_BLOCK + 1]
)
def folder(request, tmp_path_factory) -> str:
    rng = random.Random(request.param)
    fill_ids = rng.sample([*range(-40, 100), 10**12], request.param)
    person_keys = [(fill_id, qid) for fill_id in fill_ids for qid in range(12)]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        fills=[
            make_fill_row(
                fill_id, str(date(2020, 1, 6) + timedelta(weeks=week)), active=True
            )
            for week, fill_id in enumerate(fill_ids)
        ],
        human=[
            (*key, rng.choice([701] * 9 + [702, None]), 1950, None, 1)
            for key in person_keys
            if rng.random() > key[1] / 50
        ],
        human_sitelink=[
            (*key, code)
            for key in person_keys
            for code in "ab"
            if rng.random() > key[1] / 30
        ],
        human_country=[(*key, 30) for key in person_keys if rng.random() > 0.3],
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (snapshots.person_history, snapshots_sql.PERSON_HISTORY),
        (snapshots.snapshot_diff, snapshots_sql.SNAPSHOT_DIFF),
        (snapshots.sitelink_churn, snapshots_sql.SITELINK_CHURN),
        (metrics.metric_custom_bias, metrics_sql.METRIC_CUSTOM_BIAS),
        (reports.suppression_loss, reports_sql.SUPPRESSION_LOSS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_across_block_boundaries(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
