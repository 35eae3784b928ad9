"""Normalization for very short benchmark items, which are matched on whole words and any symbols they contain.

A token is a word, a single character of a script written without spaces, or a symbol. Symbols are kept because they
make up most of a short formula; sentence punctuation is always dropped.
"""

import re
import unicodedata

# Items shorter than this occur by chance as substrings of other words.
SHORT_ITEM_CHARS = 16

# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPTS = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
_PUNCTUATION = ".,;:!?¿¡'\"`‘’“”„«»。、「」『』《》"
_TOKEN = re.compile(rf"[^\W_{_UNSPACED_SCRIPTS}]+|[^\s{_PUNCTUATION}]")
_WORD_BOUNDARY = re.compile(
    rf"(?<=[ {_UNSPACED_SCRIPTS}])(?=[^ ])|(?<=[^ ])(?=[ {_UNSPACED_SCRIPTS}])"
)


def normalize_tokens(text: str) -> str:
    """Return the text's tokens, NFKC-normalized, case-folded and joined by single spaces."""
    return " ".join(_TOKEN.findall(unicodedata.normalize("NFKC", text).casefold()))


def find_word_boundaries(normalized_text: str) -> list[int]:
    """Return word boundary offsets, excluding the text's start and end because it may be a slice of a longer text."""
    return [match.start() for match in _WORD_BOUNDARY.finditer(normalized_text)]
