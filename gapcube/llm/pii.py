"""Detect personally identifiable information (PII) in text using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as Luhn or mod-97 confirms them, and context
words raise or lower their score. Detection is a single projection, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.llm.columns import let, prefix_sums, sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

# Context window in characters on each side of a span, and the score boost and penalty for context words.
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2
NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|fake|test|version|isbn|serial|order|invoice|tracking"
)

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one PII type.

    ``pattern`` is a Java regular expression that must not match the empty string, and ``valid`` validates a match.
    ``score`` is the base score, and ``context`` lists the words that boost it. ``needs`` is a cheaper prefilter
    pattern; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that checks a number's digit count and Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(value: Column) -> Column:
        terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
        return digit_count_validator(min_digits, max_digits)(value) & (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return is_valid


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and require mod 97 to equal 1."""
    compact = F.replace(value, F.lit(" "))
    rotated = F.split(F.regexp_replace(compact, "^(....)(.*)", "$2$1"), "")
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def parts_are_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _standalone_number_pattern(number_pattern: str) -> str:
    """Wrap a number pattern so that it does not match inside a word or a longer number."""
    return rf"(?=[0-9(])(?<![\w+])(?<![0-9)][ .-]){number_pattern}(?!\w|[ .-][0-9])"


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A match ends at its country's IBAN length, even if more groups follow. Unlisted countries have no fixed length.
    """

    def prefix_pattern(countries: str) -> str:
        return f"(?:{'|'.join(countries.split())}).."

    listed_patterns = [
        f"(?<={prefix_pattern(countries)})(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = (
        f"(?<!{prefix_pattern(' '.join(IBAN_COUNTRIES_BY_LENGTH.values()))})"
        + "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    )
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join([*listed_patterns, fallback_pattern])})(?!\w)"


# PII types identifiable by format alone: context never lowers them below the default threshold. The lookbehinds and
# possessive quantifiers do not change what matches; they keep matching linear and avoid stack overflows on long runs.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.85,
        "e-?mail|mail|contact|write|reach",
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        parts_are_octets,
        0.7,
        "ip|address|host|server|client",
    ),
    Recogniser(
        "card",
        r"[0-9](?: ?+[0-9]|-[0-9]){15,}+",
        luhn_validator(16, 19),
        0.8,
        "card|credit|debit|visa|payment",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        digit_count_validator(8, 15),
        0.7,
        "phone|tel|call|mobile|fax|cell",
    ),
)

# Additional PII types. Those with a base score below the default threshold are only reported near a context word.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban", _iban_pattern(), passes_mod97, 0.85, "iban|account|bank|transfer|konto"
    ),
    Recogniser(
        "short_card",
        _standalone_number_pattern(r"[34](?:[ -]?[0-9]){12,14}"),
        luhn_validator(13, 15),
        0.55,
        "card|credit|debit|amex|diners|payment",
    ),
    Recogniser(
        "ssn",
        _standalone_number_pattern(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recogniser(
        "national_phone",
        _standalone_number_pattern(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        lambda value: _extract_digits(value).rlike("^[2-9]"),
        0.4,
        "phone|tel|call|mobile|fax|cell",
    ),
)


def pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = CORE_RECOGNISERS + EXTENDED_RECOGNISERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans in a non-null text column, ordered by recogniser and then by start offset.

    ``start`` and the exclusive ``end`` are code point offsets. Each recogniser uses its leftmost non-overlapping
    matches, and substrings of a match that fails validation are not retried. Spans of different types may overlap.
    """
    prefilters = list(dict.fromkeys(recogniser.needs for recogniser in recognisers))

    def run_recognisers(text_col: Column, prefilter_hits: Column) -> Column:
        span_arrays = (
            F.when(
                prefilter_hits[prefilters.index(r.needs)],
                _find_validated_spans(text_col, r),
            )
            for r in recognisers
        )
        return F.flatten(
            F.filter(F.array(*span_arrays), lambda spans: spans.isNotNull())
        )

    def scan_text(text_col: Column) -> Column:
        return let(
            F.array(*map(text_col.rlike, prefilters)),
            lambda prefilter_hits: run_recognisers(text_col, prefilter_hits),
        )

    return F.filter(let(text, scan_text), lambda span: span["score"] >= min_score).cast(
        SPANS_SCHEMA
    )


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = CORE_RECOGNISERS + EXTENDED_RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``spans`` column with the :func:`pii_spans` of its full ``text``.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are preserved, and empty input
    produces empty output. Very long texts are not chunked, so a few copies of one must fit in the executor heap.
    """
    return docs.select(
        "doc_id", pii_spans(sanitize_text(), recognisers, min_score).alias("spans")
    )


def _find_validated_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return one recogniser's matches as spans, with a null score for invalid matches, or null if none are valid.

    Spark does not expose match positions, so offsets are computed from the cumulative lengths of the matches and the
    gaps between them. The gaps also supply the context, which avoids seeking through a long text for every span.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            score = _score_with_context(
                F.concat_ws(
                    " ",
                    F.right(gaps[i], context_chars),
                    F.left(gaps[i + 1], context_chars),
                ),
                recogniser,
            )
            return F.struct(
                F.lit(recogniser.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.when(recogniser.valid(matches[i]), score).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_sums(segment_lengths), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, recogniser.pattern)
        return F.when(
            F.exists(matches, recogniser.valid),
            let(gaps, lambda gaps_col: build_spans(matches, gaps_col)),
        )

    return let(F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_matches)


def _score_with_context(context_text: Column, recogniser: Recogniser) -> Column:
    def contains_any(words: str) -> Column:
        return context_text.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjusted_score = (
        recogniser.score
        + SUPPORT * contains_any(recogniser.context)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(adjusted_score, F.lit(1.0)), 2)
