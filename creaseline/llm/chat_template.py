"""A chat template that round-trips losslessly for any message content."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

# Special tokens of common chat formats, which must not reach a tokenizer from message content.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_LINE = re.compile(r"((?:\\.|[^\\\n])*+)\n", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, the role, a newline, the text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each special token. Special tokens must have at least two characters and no
    backslash.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = RESERVED_TOKENS

    def escape(self, text: str) -> str:
        """Escape the text so that it contains no special tokens."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return _ESCAPED.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render one turn as a (prefix, escaped text, suffix) tuple."""
        escaped_role = self.escape(role).replace("\n", "\\\n")
        return f"{self.opening}{escaped_role}\n", self.escape(text), f"{self.closing}\n"

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each rendered turn. Raise `ValueError` on malformed input."""
        *turns, rest = formatted.split(f"{self.closing}\n")
        for turn in turns:
            role_match = turn.startswith(self.opening) and _ROLE_LINE.match(
                turn, len(self.opening)
            )
            if not role_match:
                raise ValueError(f"A turn has no opening or no role: {turn[:80]!r}")
            yield self.unescape(role_match[1]), self.unescape(turn[role_match.end() :])
        if rest:
            raise ValueError(f"The last turn is not closed: {rest[:80]!r}")

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        special_tokens = (self.opening, self.closing, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return re.compile("|".join([r"\\", *patterns]))
