"""Chat template for formatting and parsing conversation turns."""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Token overhead per turn: the two markers, plus a newline after the role and after the turn.
MARKUP_TOKENS = 4


def escape(text: str) -> str:
    """Escape turn markers by adding a backslash after any ``<`` followed by a pipe or backslash."""
    return re.sub(r"<(?=[|\\])", r"<\\", text)


def unescape(text: str) -> str:
    """Restore text escaped by ``escape``."""
    return text.replace("<\\", "<")


def escape_role(role: str) -> str:
    """Percent-encode a role so it has no newlines or markers; standard roles are unchanged."""
    return quote(role)


def format_turn_header(role: str) -> str:
    """Return the header of a turn, to be followed by its escaped text and ``TURN_END``."""
    return f"{TURN_START}{escape_role(role)}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse ``formatted`` into the original role and text of each turn."""
    turns = [turn.removeprefix(TURN_START) for turn in formatted.split(TURN_END)[:-1]]
    return [
        (unquote(role), unescape(text))
        for role, text in (turn.split("\n", 1) for turn in turns)
    ]
