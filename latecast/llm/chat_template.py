"""Chat template rendering and strict parsing, with a lossless round trip. The grammar is:

    conversation = turn*
    turn         = opening(role) text closing(role)  |  "[ROLE]" text "[SAYS]" text "[/ROLE]"

Rendered turn text never contains a control string. If the source text does, the string's first
character is escaped as a numeric character reference, so ``</s>`` becomes ``&#60;/s>``. Texts
without conflicts are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

_INSTRUCTION_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


class Turn(NamedTuple):
    """A parsed turn, with the offsets of its escaped text in the formatted conversation."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when formatted text does not match the template grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose ``marks`` map each role to its opening and closing delimiters.

    Other roles are written by name using the ``named_role`` delimiters. ``reserved`` lists extra
    control strings that must be escaped in text, such as a tokenizer's other special tokens.
    """

    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_INSTRUCTION_DELIMITERS.copy
    )
    named_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        openings = [
            self.named_role[0],
            *(opening for opening, _ in self.marks.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening of its own")
        if any(
            not control or control[0] in "&#;0123456789" for control in self._controls
        ):
            raise ValueError(
                "A control string cannot be empty or start with &, #, ; or a digit"
            )

    def render(self, role: str, text: str) -> tuple[str, int]:
        """Render a turn so that it round-trips, returning the text and the number of escape passes.

        Each pass escapes the first conflicting string that remains in the role or the text.
        """
        escaped_conflicts: set[str] = set()
        while True:
            escaped_role = self._escape(role, escaped_conflicts)
            escaped_text = self._escape(text, escaped_conflicts)
            if role in self.marks:
                opening, closing = self.marks[role]
                fields = [(escaped_text, closing)]
            else:
                opening, separator, closing = self.named_role
                fields = [(escaped_role, separator), (escaped_text, closing)]
            rendered = opening + "".join(
                content + delimiter for content, delimiter in fields
            )
            if self._recovered(rendered) == [(role, text)]:
                return rendered, len(escaped_conflicts)
            escaped_conflicts.add(self._next_conflict([role, text], escaped_conflicts))

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse a formatted conversation into turns, in a single pass without backtracking."""
        position = 0

        def read_until(delimiter: str) -> tuple[str, int, int]:
            nonlocal position
            start, match = position, self._control.search(formatted, position)
            if not match or match.group() != delimiter:
                raise ChatSyntaxError(
                    f"Expected {delimiter} to end the text at {start}"
                )
            position = match.end()
            return self.unescape(formatted[start : match.start()]), start, match.start()

        while position < len(formatted):
            opening_match = self._control.match(formatted, position)
            if not opening_match or opening_match.group() not in self._openings:
                raise ChatSyntaxError(f"Expected a turn to open at {position}")
            position = opening_match.end()
            role, closing = self._openings[opening_match.group()]
            if role is None:
                role, _, _ = read_until(self.named_role[1])
            yield Turn(role, *read_until(closing))

    def unescape(self, content: str) -> str:
        """Restore the original text from its escaped form."""
        return self._reference.sub(lambda match: chr(int(match.group()[2:-1])), content)

    def _recovered(self, rendered: str) -> list[tuple[str, str]] | None:
        try:
            return [(turn.role, turn.text) for turn in self.parse(rendered)]
        except ChatSyntaxError:
            return None

    def _next_conflict(self, contents: list[str], escaped_conflicts: set[str]) -> str:
        """Return the next control string or character reference to escape in ``contents``.

        Falls back to the first character of a control string. This is needed when the end of a
        text combines with the closing delimiter to form a control string.
        """
        first_chars = sorted({control[0] for control in self._controls})
        for conflict in (*self._controls, *self._references, *first_chars):
            if conflict not in escaped_conflicts and any(
                conflict in content for content in contents
            ):
                return conflict
        raise ChatSyntaxError("The template's own marks are ambiguous")

    @staticmethod
    def _escape(content: str, conflicts: set[str]) -> str:
        if not conflicts:
            return content
        conflict_start_pattern = (
            f"(?s)(?={'|'.join(map(re.escape, sorted(conflicts)))})."
        )
        return re.sub(
            conflict_start_pattern, lambda match: f"&#{ord(match.group())};", content
        )

    @cached_property
    def _controls(self) -> list[str]:
        role_delimiters = (
            delimiter for pair in self.marks.values() for delimiter in pair
        )
        return sorted(
            {*role_delimiters, *self.named_role, *self.reserved},
            key=lambda c: (-len(c), c),
        )

    @cached_property
    def _references(self) -> list[str]:
        return sorted({f"&#{ord(control[0])};" for control in ("&", *self._controls)})

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _reference(self) -> re.Pattern:
        return re.compile("|".join(self._references))

    @cached_property
    def _openings(self) -> dict[str, tuple[str | None, str]]:
        role_openings = {
            opening: (role, closing) for role, (opening, closing) in self.marks.items()
        }
        return role_openings | {self.named_role[0]: (None, self.named_role[2])}
