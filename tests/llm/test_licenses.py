import math
import random
import re
from collections import Counter

import pytest

from gapcube.llm.license_catalog import MENTIONS, NOTICES
from gapcube.llm.license_templates import Template, split_words
from gapcube.llm.licenses import scan_licenses
from gapcube.llm.queries import license_labels
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}

# The recommended GNU license notice, with placeholders for the license name and version.
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
    License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
    later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU
    {0} License for more details. You should have received a copy of the GNU {0} License along with this program."""
SECONDARY_LICENSES = """1.12. "Secondary License" means either the GNU General Public License, Version 2.0, the GNU
    Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later
    versions of those licenses."""


def detect_labels(spark, texts, *templates) -> list[list[str]]:
    """Return the license labels of the notices and SPDX tags in each text."""
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), *templates)
    return [
        labels
        for _, labels in collect_sorted(
            scanned_df, "doc_id", "filter(matches, m -> m.kind != 'mention').label"
        )
    ]


def reference_match(
    template: Template, words: list[str], start: int, idf
) -> tuple | None:
    """Align a template at `start` and return its priority and key phrase span, or None if it does not match."""

    def find_phrase(phrase: list[str], positions) -> list[int]:
        return [
            pos
            for pos in positions
            if pos >= 0 and words[pos : pos + len(phrase)] == phrase
        ]

    def get_nearby_positions(offset: int) -> list[int]:
        return [
            start + offset + shift
            for shift in sorted(range(-template.slack, template.slack + 1), key=abs)
        ]

    key_matches = [
        (find_phrase(phrase, get_nearby_positions(offset)), len(phrase))
        for offset, phrase in template.key_phrases()
    ]
    matched_words = [
        word
        for offset, word in enumerate(template.words())
        if find_phrase([word], get_nearby_positions(offset))
    ]
    score = sum(map(idf, matched_words)) / sum(map(idf, template.words()))
    ending = split_words(template.ending)
    if score < 0.5 or not all(hits for hits, _ in key_matches):
        return None
    span_start = min(hits[0] for hits, _ in key_matches)
    span_end = max(hits[0] + size for hits, size in key_matches)
    ends = [
        pos + len(ending)
        for pos in find_phrase(ending, range(span_end, span_start + template.reach))
    ]
    n_key_words = (
        ends[-1] - span_start if ends else sum(size for _, size in key_matches)
    )
    return (
        (
            n_key_words,
            len(template.label),
            round(score, 9),
            -max(start, 0),
            template.label,
        ),
        span_start,
        max([span_end, *ends]),
    )


def reference_notices(words: list[str], idf) -> list[tuple]:
    """Try each notice at every occurrence of its rarest key word, then resolve overlapping matches by priority."""
    matches = []
    for template in NOTICES:
        key_words = (
            pair
            for offset, phrase in template.key_phrases()
            for pair in enumerate(phrase, offset)
        )
        _, anchor, rarest = max((idf(word), pos, word) for pos, word in key_words)
        starts = (pos - anchor for pos, word in enumerate(words) if word == rarest)
        matches += filter(
            None, (reference_match(template, words, start, idf) for start in starts)
        )
    best = [
        priority
        for priority, begin, end in matches
        if not any(p > priority and b < end and begin < e for p, b, e in matches)
    ]
    return sorted((label, -start, score) for _, _, score, start, label in best)


def reference_scan(text: str | None) -> tuple[int, list[tuple]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered)
    positions = range(len(words))
    return len(words), [
        (pos, label)
        for pos in positions
        for label, p in PHRASES.items()
        if words[pos : pos + len(p)] == p
    ]


def test_mentions_match_reference_scan(spark):
    parts = [
        "CC",
        "cc-by",
        "by",
        "all",
        "Rights",
        "reserved",
        "all rights",
        "general public",
        "LICENSE",
        "é",
        "İ",
        "_",
    ]
    rng = random.Random(10)
    texts = [
        "".join(rng.choice(parts) + rng.choice(" " * 6 + "\n ") for _ in range(15))
        for _ in range(500)
    ]
    rows = [*enumerate(texts), (600, "cc by " * 20_000), *edge_case_rows()]
    scanned_rows = scan_licenses(documents(spark, rows), MENTIONS).collect()
    actual = [
        (doc_id, n_words, sorted((m.start, m.label) for m in matches))
        for doc_id, n_words, matches in scanned_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )


def test_fuzzy_notice_matching_requires_exact_key_phrases(spark):
    cases = {
        "This file is licensed to you under the Apache License (Version 2.0).": {
            "apache-2.0"
        },
        "Apache License 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Licensed under the Apache web License, Version 2.0": set(),
        "under the GNU General Public License, version 3.": {"gpl-3.0"},
        "MIT License": {"mit"},
        "Ich gehe mit dir under the license": set(),
        "Licensed under CC BY-NC 4.0. Code: released under the MIT license": {
            "cc-by-nc-4.0",
            "mit",
        },
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, list(enumerate(cases))), NOTICES),
        "doc_id",
        "matches.label",
    )
    assert [set(labels) for _, labels in actual] == list(cases.values())


def test_detects_licenses_from_urls_and_abbreviations(spark):
    cases = {
        "Photo: https://creativecommons.org/licenses/by-nc-sa/4.0/deed.en": [
            "cc-by-nc-sa-4.0"
        ],
        "http://creativecommons.org/licenses/by/3.0/": ["cc-by-3.0"],
        "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0-1.0"],
        "See http://www.apache.org/licenses/LICENSE-2.0.txt": ["apache-2.0"],
        "@license https://opensource.org/licenses/MIT": ["mit"],
        "https://www.gnu.org/licenses/lgpl-3.0.html": ["lgpl-3.0"],
        "https://www.gnu.org/licenses/fdl-1.3.html": ["gfdl-1.3"],
        "Read more at https://www.gnu.org/licenses/ and https://creativecommons.org/licenses/": [],
        "Licensed under GPLv3": ["gpl-3.0"],
        "released under the terms of the GNU LGPLv2.1": ["lgpl-2.1"],
        "The server is available under the AGPLv3, and its client is MIT-licensed.": [
            "agpl-3.0",
            "mit",
        ],
        "A talk on the history of the GPLv3": [],
    }
    assert detect_labels(spark, cases) == list(cases.values())


def test_distinguishes_related_licenses(spark):
    cases = {
        GNU_NOTICE.format("General Public", 3): ["gpl-3.0"],
        GNU_NOTICE.format("Lesser General Public", 3): ["lgpl-3.0"],
        GNU_NOTICE.format("Lesser General Public", 2.1): ["lgpl-2.1"],
        GNU_NOTICE.format("Affero General Public", 3): ["agpl-3.0"],
        "released under the GNU Lesser General Public License": ["lgpl"],
        "under the GNU General Public License v3.0 or the MIT License": [
            "gpl-3.0",
            "mit",
        ],
        "MIT License or Apache License 2.0": ["mit", "apache-2.0"],
        SECONDARY_LICENSES: ["mpl-2.0"],
        "made available under the terms of the Eclipse Public License v1.0 which accompanies this": [
            "epl-1.0"
        ],
        "made available under the terms of the Eclipse Public License 2.0 which is available at": [
            "epl-2.0"
        ],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": [
            "bsl-1.0"
        ],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": [
            "cc-by-3.0"
        ],
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
            "cc-by-nc-sa-4.0"
        ],
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": [
            "cc-by-sa-4.0"
        ],
    }
    assert detect_labels(spark, cases) == list(cases.values())


def test_detects_every_license_in_spdx_expression(spark):
    cases = {
        "// SPDX-License-Identifier: MIT\nor not": ["mit"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR ISC */": [
            "gpl-2.0",
            "isc",
        ],
        "an spdx license identifier; <!--SPDX-License-Identifier: LGPL-2.1+ AND (Zlib OR LicenseRef-own)-->": [
            "lgpl-2.1",
            "zlib",
            "licenseref-own",
        ],
        "SPDX-License-Identifier:\nMIT, xSPDX-License-Identifier: MIT, SPDX-License-Identifiers: MIT": [],
    }
    actual = detect_labels(spark, [*cases, "SPDX-License-Identifier: 0BSD. " * 5000])
    assert (
        list(map(set, actual[:-1])) == list(map(set, cases.values()))
        and actual[-1] == ["0bsd"] * 5000
    )


def test_full_license_text_takes_precedence_over_referenced_licenses(spark):
    # Synthetic license texts; the first shares only its opening and ending with a real license.
    rng = random.Random(1)
    gpl_reference = "under the GNU General Public License, version 3"
    terms = f"{random_text(rng, 900)} {gpl_reference} {random_text(rng, 900)}"
    truncated_text = f"Mozilla Public License Version 2.0\n====\n1. Definitions {terms}"
    full_text = f"{truncated_text} as defined by the Mozilla Public License, v. 2.0."
    custom_text = f"The Gull Licence. {terms}"
    actual = detect_labels(
        spark,
        [f"{full_text} MIT License {full_text}", truncated_text, custom_text],
        [*NOTICES, Template.of_text("gull", custom_text)],
    )
    assert actual == [["mpl-2.0", "mit", "mpl-2.0"], ["mpl-2.0", "gpl-3.0"], ["gull"]]


def test_notices_match_brute_force_scan(spark):
    # Synthetic documents: concatenated catalog templates with random word deletions and insertions.
    rng = random.Random(11)

    def make_noisy_text(template: Template) -> str:
        words = f"{template.wording} {rng.choice(NOTICES).wording} {template.ending}".split()
        return " ".join(
            rng.choices([word, "", f"{word} {random_text(rng, 2)}"], [30, 1, 1])[0]
            for word in words
        )

    texts = [
        " ".join(map(make_noisy_text, rng.choices(NOTICES, k=rng.randint(0, 3))))
        for _ in range(80)
    ]
    doc_freq = Counter(word for text in texts for word in set(split_words(text)))
    expected = [
        reference_notices(
            split_words(text), lambda word: 1 + math.log(81 / (doc_freq[word] + 1))
        )
        for text in texts
    ]
    scanned_rows = collect_sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), NOTICES),
        "doc_id",
        "matches",
    )
    assert [
        sorted((m.label, m.start, round(m.score, 9)) for m in matches)
        for _, matches in scanned_rows
    ] == expected
    assert len({label for notices in expected for label, *_ in notices}) > 40


def test_every_template_fully_matches_its_own_text(spark):
    rows = [
        (doc_id, f"Two words {template.wording}")
        for doc_id, template in enumerate(NOTICES)
    ]
    for doc_id, _, matches in scan_licenses(documents(spark, rows)).collect():
        assert (
            NOTICES[doc_id].label,
            2,
            2 + len(NOTICES[doc_id].words()),
            1.0,
            "notice",
        ) in map(tuple, matches)


def test_missing_word_penalty_is_idf_weighted(spark):
    rows = [
        (0, "key rare"),
        (1, "common key"),
        *((doc_id, "common") for doc_id in range(2, 30)),
    ]
    scanned_df = scan_licenses(
        documents(spark, rows), [Template("own", "common [key] rare")], min_score=0
    )
    without_common, without_rare = collect_sorted(
        scanned_df.filter("doc_id < 2"), "doc_id", "matches[0].score"
    )
    assert 1 > without_common[1] > 0.8 > without_rare[1]


def test_empty_table_returns_no_rows_and_template_requires_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        Template("own", "no key phrase")


def test_query_summarises_matches(spark, medium_dir):
    expected = []
    for doc_id, text in sorted(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    ):
        n_words, mentions = reference_scan(text)
        first_pos, last_pos = (
            (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        )
        labels = ",".join(sorted({label for _, label in mentions}))
        expected.append(
            (
                doc_id,
                n_words,
                len(mentions),
                first_pos,
                last_pos,
                labels,
                "mit license" in text.lower(),
            )
        )
    actual = collect_sorted(license_labels(spark, medium_dir))
    assert [(*row[:6], "mit" in row[6].split(",")) for row in actual] == expected
    assert all(0 <= row[7] <= 1 and bool(row[7]) == bool(row[6]) for row in actual)
