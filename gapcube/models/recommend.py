"""Which projects are most likely to want an article on a person next.

The model is a one-step random walk: from each project that has the person, to one of that project's
people, to another of their projects. A candidate's score is the mean chance of arriving there. The
walk is smoothed towards overall popularity, which carries the projects that have little evidence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.operators.cooccurrence import count_cooccurrences
from gapcube.operators.keyed import union_by_name
from gapcube.scratch import materialize

# How many people's worth of evidence the popularity prior has.
SMOOTHING = 20.0

# The most entries of the walk's matrix that the session or a task holds at once (8 MB), and the people per step.
MAX_BLOCK_ENTRIES = 1 << 20
PEOPLE_PER_BATCH = 512

_CANDIDATE_SCHEMA = "human_id bigint, sitelink string, score double, is_hit boolean"


def with_holdout_link(sitelinks: DataFrame, test_person: str) -> DataFrame:
    """Each person's ``links``, less one ``hidden`` link for evaluation where the SQL condition holds.

    Only people with at least two links lose one: that at their id modulo their number of links.
    """
    return (
        sitelinks.groupBy("human_id")
        .agg(F.expr("sort_array(collect_set(sitelink)) AS links"))
        .selectExpr(
            "*",
            f"IF(size(links) > 1 AND ({test_person}), links[int(pmod(human_id, size(links)))], NULL) AS hidden",
        )
        .withColumn("links", F.expr("array_except(links, array(hidden))"))
    )


def recommend(
    people: DataFrame, places: int = 5, block_entries: int = MAX_BLOCK_ENTRIES
) -> DataFrame:
    """The best ``places`` projects outside each person's ``links``, and whether each is their ``hidden`` one.

    The candidates are taken in blocks of bounded size. Each block meets all people where they are stored and
    offers its best, so only offers are shuffled, and by person. Ties go to the first code.
    """
    people = materialize(
        people.filter("size(links) > 0").select("human_id", "links", "hidden")
    )
    # Weighting a person by their other links makes them count once, however many articles they have.
    pairs = materialize(
        count_cooccurrences(people, "links", weight="1 / greatest(size(links) - 1, 1)")
    )
    steps = pairs.filter("item_a != item_b").selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (link, sitelink)", "together"
    )
    weights = pairs.filter("item_a = item_b").selectExpr(
        "item_a AS link", "together AS weight"
    )
    totals = [
        F.expr("sum(weight) AS weight"),
        F.expr("coalesce(sum(together), 0) AS evidence"),
    ]
    projects = (
        union_by_name([steps, weights])
        .groupBy("link")
        .agg(*totals)
        .toArrow()
        .sort_by("link")
    )
    width = max(block_entries // max(len(projects), 1), 1)
    blocks = (
        range(first, min(first + width, len(projects)))
        for first in range(0, max(len(projects), 1), width)
    )
    place = "row_number() OVER (PARTITION BY human_id ORDER BY score DESC, sitelink) AS place"
    return (
        union_by_name(
            _top_candidates_in_block(people, steps, projects, block, places)
            for block in blocks
        )
        .selectExpr("human_id", place, "sitelink", "score", "is_hit")
        .filter(f"place <= {places:d}")
    )


def _top_candidates_in_block(
    people: DataFrame, steps: DataFrame, projects: pa.Table, block: range, places: int
) -> DataFrame:
    """Each person's best candidates among the projects whose numbers are in the block."""
    codes = projects["link"].combine_chunks()
    candidates = codes[block.start : block.stop]
    entries = steps.filter(F.col("sitelink").isin(candidates.to_pylist())).toArrow()
    weights = projects["weight"].to_numpy()
    walk = np.zeros((len(codes), len(block)))
    origins = pc.index_in(entries["link"], codes)
    targets = pc.index_in(entries["sitelink"], candidates)
    walk[origins.to_numpy(), targets.to_numpy()] = entries["together"].to_numpy()
    walk += SMOOTHING * weights[block] / weights.sum()
    walk /= projects["evidence"].to_numpy()[:, None] + SMOOTHING

    def best_of(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = part["links"].value_lengths().to_numpy()
        everyone = np.arange(part.num_rows)
        held = pc.index_in(part["links"].flatten(), codes).to_numpy()
        scores = np.add.reduceat(walk[held], np.cumsum(sizes) - sizes) / sizes[:, None]
        inside = (held >= block.start) & (held < block.stop)
        scores[np.repeat(everyone, sizes)[inside], held[inside] - block.start] = -1
        for _ in range(min(places, len(block))):
            best = scores.argmax(axis=1)
            top = scores[everyone, best]
            chosen = candidates.take(best)
            scores[everyone, best] = -1
            columns = [
                part["human_id"],
                chosen,
                top,
                pc.equal(chosen, part["hidden"]).fill_null(False),
            ]
            yield pa.record_batch(
                columns, names=["human_id", "sitelink", "score", "is_hit"]
            ).filter(top >= 0)

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PEOPLE_PER_BATCH):
                yield from best_of(batch.slice(first, PEOPLE_PER_BATCH))

    return people.mapInArrow(suggest, _CANDIDATE_SCHEMA)
