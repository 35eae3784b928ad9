"""Template definitions and tokenization for license scanning."""

import re
from dataclasses import dataclass
from enum import StrEnum

# Word separators for text in which A-Z has been lowercased: every ASCII character except digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"

# For a full license text: the number of required words at each end, and the number of leading words that are scored.
KEY_WORDS, OPENING_WORDS = 10, 60


def split_words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


class TemplateKind(StrEnum):
    """How matches are reported: mentions and tags always, endings never, and only the best of overlapping notices."""

    MENTION = "mention"
    NOTICE = "notice"
    ENDING = "ending"
    TAG = "tag"


@dataclass(frozen=True)
class Template:
    """A license text pattern, with required key phrases in square brackets.

    Phrases and words may be up to ``slack`` positions from their expected offset, and non-key words may be missing.
    A template for the start of a long license sets ``ending`` to its last words. If they occur within ``reach`` words,
    the match is extended to cover them, so it takes precedence over references to other licenses within the text.
    """

    label: str
    wording: str
    slack: int = 3
    kind: TemplateKind = TemplateKind.NOTICE
    ending: str = ""
    reach: int = 0

    def __post_init__(self) -> None:
        if not self.key_phrases() or not all(words for _, words in self.key_phrases()):
            raise ValueError(
                f"the template for {self.label} needs key phrases with words, in square brackets"
            )

    @classmethod
    def of_text(cls, label: str, text: str) -> "Template":
        """Build a template from a full license text, such as a custom license file."""
        words = split_words(text)
        wording = f"[{' '.join(words[:KEY_WORDS])}] {' '.join(words[KEY_WORDS:OPENING_WORDS])}"
        return cls(
            label,
            wording,
            ending=" ".join(words[-KEY_WORDS:]),
            reach=len(words) * 11 // 10,
        )

    def words(self) -> list[str]:
        return split_words(self.wording)

    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and the words of each key phrase."""
        phrases = re.finditer(r"\[(.*?)]", self.wording, re.DOTALL)
        return [
            (len(split_words(self.wording[: phrase.start()])), split_words(phrase[1]))
            for phrase in phrases
        ]

    def with_ending(self) -> list["Template"]:
        """Return this template, plus a template for its ending if it has one."""
        return (
            [self, Template(self.label, f"[{self.ending}]", 0, TemplateKind.ENDING)]
            if self.ending
            else [self]
        )
