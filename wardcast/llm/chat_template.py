"""A chat template whose output can be parsed back losslessly.

Control strings in a message are escaped with a backslash after their first character, and backslashes are doubled.
This prevents message text from injecting a turn, and unescaping restores the original text.
"""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
# Opening and closing delimiters per role. Any other role is written by name after [ROLE].
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_BEGIN = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    ROLE_BEGIN,
    ROLE_END,
    TURN_END,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Escape backslashes and control strings in ``text``."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        f"{ROLE_BEGIN}{escape(role)}{ROLE_END}",
        TURN_END,
    )
    return opening, escape(text), closing


def parse_turns(window_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(window_text)
    for before, delimiter, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER[delimiter], unescape(after)
        elif delimiter == ROLE_END:
            yield unescape(before), unescape(after)
