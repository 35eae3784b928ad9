"""All addresses and numbers in this module are synthetic test data or published examples."""

import hashlib
import random
import re

from gapcube.llm.pii import CORE_RECOGNISERS, find_pii
from gapcube.llm.queries import personal_data
from tests.llm.corpus import documents, edge_case_rows, sort_rows, read_table_rows
from tests.support import collect_sorted


def is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans_by_id(df) -> list[tuple]:
    return sort_rows(
        (doc_id, [tuple(span)[:3] for span in spans]) for doc_id, spans in df.collect()
    )


def test_core_recognisers_match_reference_regexes(spark):
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "7",
        "00",
        "255",
        "256",
        "1.2.3.4",
        "\n",
        "x",
        "٣",
    ]
    parts += [
        "\U0001f600",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-4477",
        " test ",
        "card ",
    ]
    rng = random.Random(9)
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(25))))
        for doc_id in range(2000)
    ]
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert {
        span[0] for _, spans in expected for span in spans
    } == REFERENCE_PATTERNS.keys()
    assert (
        collect_spans_by_id(find_pii(documents(spark, rows), CORE_RECOGNISERS))
        == expected
    )


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "IBAN GB82 WEST 1234 5698 7654 32.": [("iban", 5, 32, 1.0)],
        "DE89370400440532013000, DE89370400440532013001": [("iban", 0, 22, 0.85)],
        "BE68 5390 0754 7034 BIC GEBABEBB": [("iban", 0, 19, 0.85)],
        "ES91 2100 0418 4502 0005 1332 EUR 20": [("iban", 0, 29, 0.85)],
        "NO93 8601 1117 947 NL91 ABNA 0417 1643 00 2024": [
            ("iban", 0, 18, 0.85),
            ("iban", 19, 41, 0.85),
        ],
        "BE68 5390 0754 70345, BE68 5390 0754": [],
        "amex 3782 822463 10005": [("short_card", 5, 22, 0.85)],
        "order 378282246310005": [],
        "SSN: 078-05-1120": [("ssn", 5, 16, 0.7)],
        "078-05-1120": [],
        "ssn 000-05-1120": [],
        "call (555) 010-4477": [("national_phone", 5, 19, 0.7)],
        "call +1 (555) 010-4477": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
    }
    actual = collect_sorted(find_pii(documents(spark, list(enumerate(cases)))))
    assert [list(map(tuple, spans)) for _, spans in actual] == list(cases.values())


def test_handles_edge_case_rows_and_long_repetitive_inputs(spark):
    adversarial_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "." * 300_000,
    ]
    rows = [*enumerate(adversarial_texts), *edge_case_rows()]
    dense_pii_rows = [(10, "é 1.2.3.4 " * 5000), (11, "a@" + "b." * 100_000 + "c")]
    expected = [
        (10, [("ip", 10 * n + 2, 10 * n + 9) for n in range(5000)]),
        (11, [("email", 0, 200_003)]),
    ]
    actual = collect_spans_by_id(find_pii(documents(spark, rows + dense_pii_rows)))
    assert actual == sort_rows(expected + [(doc_id, []) for doc_id, _ in rows])
    assert find_pii(documents(spark, [])).isEmpty()


def test_query_summarises_spans_without_python_udfs_or_shuffle(
    spark, medium_dir, capsys
):
    expected = []
    for doc_id, text in sorted(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    ):
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    result_df = personal_data(spark, medium_dir)
    assert collect_sorted(result_df.drop("top_score")) == expected
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
