"""Detect license notices in text with a positional index of rare words, using only built-in Spark functions.

A single pass over the texts materializes the positions of all template words. Each template is indexed by its
key-phrase word with the lowest document frequency, so only a document's highest-IDF license words are looked up,
with no loss of recall. Each hit gives a candidate start position; the template's postings are intersected with
the document's at those relative positions, and its key phrases are verified. Among notices whose key phrases overlap,
the one with the most key words is kept. Only word counts are shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.llm.columns import let, sanitize_text
from gapcube.llm.license_catalog import CATALOG, SPDX_TAG
from gapcube.llm.license_templates import SEPARATORS, WORD, TemplateKind, Template
from gapcube.scratch import materialize

_TEMPLATE_INDEX_SCHEMA = """map<string, array<struct<
    label: string, kind: string, anchor: int, reach: int, shifts: array<int>,
    key_phrases: array<struct<offset: int, words: array<string>>>,
    postings: array<struct<word: string, idf: double>>>>>"""

# The tag pattern matches exactly where ``SPDX_TAG`` does, and captures any SPDX expression on the rest of the line.
_SPDX_IDENTIFIER = r"[a-z0-9]++(?:[.:-]++[a-z0-9]++)*+\+?"
_SPDX_TAG_PATTERN = (
    f"(?<![^{SEPARATORS}])"
    + f"[{SEPARATORS}]++".join(SPDX_TAG.words())
    + f"(?![^{SEPARATORS}])"
    rf"(?=(?:[ \t]*+:[ \t(\"]*+({_SPDX_IDENTIFIER}(?:[ \t)]++(?:and|or|with)[ \t(]++{_SPDX_IDENTIFIER})*+))?)"
)
_SPDX_MODIFIERS = (
    rf"[ \t)]++with[ \t(]++{_SPDX_IDENTIFIER}|(?:-only|-or-later|\+)(?![^ \t)])"
)
_SPDX_OPERATOR = r"[ \t)]++(?:and|or)[ \t(]++"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = CATALOG, min_score: float = 0.5
) -> DataFrame:
    """Scan each row's full ``text`` for licenses and return ``doc_id``, ``n_words`` and ``matches``.

    A match has a ``label``, a 0-based word span from ``start`` to ``end`` (exclusive), a ``score`` and its template's
    ``kind``. The score is the IDF-weighted fraction of template words found in position, and must be at least
    ``min_score``. Null and empty texts have no words and no matches. Duplicate rows and rows with a null id are
    preserved, and empty input gives empty output. The word array of a very long text must fit in the executor heap.
    """
    templates = list(
        dict.fromkeys(part for template in templates for part in template.with_ending())
    )
    vocabulary = sorted({word for template in templates for word in template.words()})
    lowercased = docs.select(
        "doc_id",
        F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase).alias("text"),
    )
    vocab_words = F.transform(
        F.regexp_extract_all("text", F.lit(WORD), 0),
        lambda word: F.when(word.isin(vocabulary), word),
    )
    spdx_expressions = F.when(
        F.col("text").contains("spdx"),
        F.regexp_extract_all("text", F.lit(_SPDX_TAG_PATTERN), 1),
    )
    index = materialize(
        lowercased.select(
            "doc_id", vocab_words.alias("words"), spdx_expressions.alias("expressions")
        )
    )
    template_index = _index_by_rarest_word(templates, _compute_idf(index, vocabulary))
    matches = F.sort_array(
        F.filter(
            _candidates(F.col("words"), template_index),
            lambda match: match["score"] >= min_score,
        )
    )
    for step in (
        _extend_to_endings,
        _resolve_overlaps,
        lambda resolved: _format_matches(resolved, F.col("expressions")),
    ):
        matches = let(matches, step)
    return index.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def _compute_idf(index: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each template word's smoothed IDF over all documents. The collect is bounded by the vocabulary size."""
    doc_words = index.select(F.explode(F.array_distinct("words")).alias("word"))
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    n_docs = index.count()
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _index_by_rarest_word(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    template_index = defaultdict(list)
    for template in templates:
        phrases = template.key_phrases()
        key_words = (
            pair for offset, words in phrases for pair in enumerate(words, offset)
        )
        _, anchor, rarest_word = max((idf[word], pos, word) for pos, word in key_words)
        template_index[rarest_word].append(
            {
                "label": template.label,
                "kind": template.kind,
                "anchor": anchor,
                "reach": template.reach,
                "shifts": sorted(range(-template.slack, template.slack + 1), key=abs),
                "key_phrases": [
                    {"offset": offset, "words": words} for offset, words in phrases
                ],
                "postings": [
                    {"word": word, "idf": idf[word]} for word in template.words()
                ],
            }
        )
    return template_index


def _candidates(words: Column, template_index: Mapping[str, list[dict]]) -> Column:
    """Return candidate matches by evaluating each template at every occurrence of its anchor word."""
    lookup = F.from_json(F.lit(json.dumps(template_index)), _TEMPLATE_INDEX_SCHEMA)
    anchor_positions = F.array_compact(
        F.transform(
            words, lambda word, pos: F.when(word.isin(list(template_index)), pos)
        )
    )

    def match_at(pos: Column) -> Column:
        results = F.transform(
            lookup[words[pos]],
            lambda template: _match_template(words, template, pos - template["anchor"]),
        )
        return F.array_compact(results)

    return F.flatten(F.transform(anchor_positions, match_at))


def _match_template(words: Column, template: Column, start: Column) -> Column:
    """Match a template at ``start``, or return null if a key phrase is missing. The struct sorts by ``key_start``."""
    postings = template["postings"]
    phrases = template["key_phrases"]

    def find_phrase(phrase: Column) -> Column:
        def matches_at_shift(shift: Column) -> Column:
            pos = start + phrase["offset"] + shift
            expected = phrase["words"]
            return F.when(
                F.get(words, pos) == expected[0],
                F.slice(words, pos + 1, F.size(expected)) == expected,
            )

        return (
            start
            + phrase["offset"]
            + F.get(F.filter(template["shifts"], matches_at_shift), 0)
        )

    def matched_idf(posting: Column, offset: Column) -> Column:
        is_matched = F.exists(
            template["shifts"],
            lambda shift: F.get(words, start + offset + shift) == posting["word"],
        )
        return F.when(is_matched, posting["idf"]).otherwise(0.0)

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def build_match(positions: Column) -> Column:
        match = F.struct(
            F.array_min(positions).alias("key_start"),
            F.array_max(
                F.zip_with(
                    positions,
                    phrases,
                    lambda pos, phrase: pos + F.size(phrase["words"]),
                )
            ).alias("key_end"),
            F.size(F.flatten(phrases["words"])).alias("key_words"),
            (
                array_sum(F.transform(postings, matched_idf))
                / array_sum(postings["idf"])
            ).alias("score"),
            F.greatest(start, F.lit(0)).alias("start"),
            F.least(start + F.size(postings), F.size(words)).alias("end"),
            *(template[name].alias(name) for name in ("label", "kind", "reach")),
        )
        return F.when(F.forall(positions, F.isnotnull), match)

    return let(F.transform(phrases, find_phrase), build_match)


def _extend_to_endings(matches: Column) -> Column:
    """Extend each match to its last ending within ``reach``. All words in the extended span count as key words."""

    def get_search_limit(match: Column) -> Column:
        return match["key_start"] + match["reach"]

    def extend_match(match: Column, neighbours: Column) -> Column:
        def is_matching_ending(other: Column) -> Column:
            in_range = (other["key_start"] >= match["key_end"]) & (
                other["key_start"] < get_search_limit(match)
            )
            return (
                (other["kind"] == TemplateKind.ENDING.value)
                & (other["label"] == match["label"])
                & in_range
            )

        def extend_to(end: Column) -> Column:
            extended = match.withField("end", end).withField("key_end", end)
            return F.when(end.isNull(), match).otherwise(
                extended.withField("key_words", end - match["key_start"])
            )

        return let(
            F.array_max(F.filter(neighbours, is_matching_ending)["key_end"]), extend_to
        )

    return F.filter(
        _map_with_neighbours(matches, get_search_limit, extend_match),
        lambda match: match["kind"] != TemplateKind.ENDING.value,
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Drop each notice whose key phrases overlap those of one with more key words, a longer label or a higher score."""

    def get_priority(match: Column) -> Column:
        return F.struct(
            match["key_words"],
            F.length(match["label"]),
            match["score"],
            -match["start"],
            match["label"],
        )

    def null_if_superseded(match: Column, neighbours: Column) -> Column:
        def supersedes(other: Column) -> Column:
            overlaps = (other["key_start"] < match["key_end"]) & (
                match["key_start"] < other["key_end"]
            )
            return (
                (other["kind"] == TemplateKind.NOTICE.value)
                & overlaps
                & (get_priority(other) > get_priority(match))
            )

        return F.when(
            (match["kind"] != TemplateKind.NOTICE.value)
            | ~F.exists(neighbours, supersedes),
            match,
        )

    return F.array_compact(
        _map_with_neighbours(
            matches, lambda match: match["key_end"], null_if_superseded
        )
    )


def _map_with_neighbours(
    matches: Column,
    get_limit: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func`` to each sorted match and a window of its neighbours.

    Two matches are in each other's window whenever the later one starts before ``get_limit`` of the earlier one.
    The window width is doubled until this holds for the whole document, which avoids quadratic cost.
    """

    def widen_window(width: Column, _: Column) -> Column:
        too_narrow = F.transform(
            matches,
            lambda match, i: F.get(matches, i + width)["key_start"] < get_limit(match),
        )
        return F.when(F.array_contains(too_narrow, True), 2 * width).otherwise(width)

    def map_windows(width: Column) -> Column:
        def get_window(i: Column) -> Column:
            return F.slice(matches, F.greatest(i - width, F.lit(0)) + 1, 2 * width + 1)

        return F.transform(matches, lambda match, i: func(match, get_window(i)))

    return let(
        F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(matches) + 1).cast("int")),
            F.lit(1),
            widen_window,
        ),
        map_windows,
    )


def _format_matches(matches: Column, spdx_expressions: Column) -> Column:
    """Select the output fields and expand each SPDX tag to one match per license, omitting ``WITH`` exceptions."""

    def to_output_struct(match: Column, label: Column) -> Column:
        return F.struct(
            label.alias("label"),
            *(match[name].alias(name) for name in ("start", "end", "score", "kind")),
        )

    def expand_tag(tag: Column, i: Column) -> Column:
        labels = F.split(
            F.regexp_replace(spdx_expressions[i], _SPDX_MODIFIERS, ""), _SPDX_OPERATOR
        )
        return F.transform(
            F.array_distinct(F.array_remove(labels, "")),
            lambda label: to_output_struct(tag, label),
        )

    non_tag_matches = F.filter(
        matches, lambda match: match["kind"] != TemplateKind.TAG.value
    )
    tag_matches = F.flatten(
        F.transform(
            F.filter(matches, lambda match: match["kind"] == TemplateKind.TAG.value),
            expand_tag,
        )
    )
    return F.concat(
        F.transform(
            non_tag_matches, lambda match: to_output_struct(match, match["label"])
        ),
        tag_matches,
    )
