"""String matching, normalization and formatting helpers."""

from __future__ import annotations

from plumbline.functions.literals import literal


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text``, including any trailing newline, matches ``pattern``."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def parse_int(text: str) -> str:
    """Parse one to nine ASCII digits, optionally surrounded by spaces, as an integer. Return null otherwise."""
    return f"IF({full_match(text, ' *[0-9]{1,9} *')}, try_cast({text} AS INT), NULL)"


def normalize_name(name: str) -> str:
    """Trim and uppercase ``name`` for matching people across files."""
    return f"upper(trim({name}))"


def normalize_company_name(name: str) -> str:
    """Like :func:`normalize_name`, but also collapse each run of spaces and no-break spaces into a single space."""
    space_pattern = literal("[ \N{NO-BREAK SPACE}]+")
    return normalize_name(f"regexp_replace({name}, {space_pattern}, ' ')")


def format_dollars(amount: str) -> str:
    """Format ``amount`` as a dollar string such as ``$1234.50``, preserving nulls."""
    return f"IF({amount} IS NULL, NULL, format_string('$%.2f', double({amount})))"
