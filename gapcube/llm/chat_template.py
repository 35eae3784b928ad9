"""Chat templates that delimit turns and escape any text that could be mistaken for a delimiter.

Escaping doubles each backslash and inserts one after the first character of each control string. Escaped text contains
no control strings, which prevents turn injection. Removing the backslash before any character restores the original.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, the percent-encoded role, ``separator``, the escaped text and ``closing``.

    The control strings are ``opening`` and ``closing`` with surrounding whitespace stripped.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        end_marker = self.closing.strip()
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if (
            any(
                end_marker.startswith(end_marker[i:]) for i in range(1, len(end_marker))
            )
            or end_marker in self.opening + self.separator
        ):
            raise ValueError(
                "the closing must neither end as it begins nor be part of another mark"
            )
        if not all(
            re.match(r"[^\w.*+%-]", delimiter)
            for delimiter in (self.separator, end_marker)
        ):
            raise ValueError(
                "the separator and the closing must begin with a character that no encoded role has"
            )

    @property
    def controls(self) -> tuple[str, str]:
        return self.opening.strip(), self.closing.strip()

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), F.url_encode(role), F.lit(self.separator))

    def escaped(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            )
            return F.struct(
                F.url_decode(parts[0]).alias("role"),
                self.unescaped(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted_text, re.escape(self.closing)), ""),
            parse_turn,
        )


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
