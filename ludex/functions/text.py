"""Text expressions for rulebook pages: tokens, windows and short hashes.

A token is a maximal run of non-whitespace characters, with whitespace as
Unicode defines it (``(?U)`` makes Java's ``\\S`` treat the no-break space as
whitespace, as Python's ``str.split`` does). Punctuation stays in its token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"(?U)\S+"
CONTENT_PATTERN = r"(?U)\S"


def token_count(text: Column) -> Column:
    """Number of whitespace-separated tokens."""
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def tokens(text: Column) -> Column:
    """The tokens of ``text`` in order, as ``array<string>``."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def has_content(text: Column) -> Column:
    """True when ``text`` holds at least one non-whitespace character."""
    return text.rlike(CONTENT_PATTERN)


def window_starts(n_tokens: Column, size: int = 500, overlap: int = 50) -> Column:
    """0-based starts of overlapping windows over ``n_tokens`` tokens.

    Starts step by ``size - overlap`` up to and including
    ``max(n - overlap - 1, 0)``, so no window consists of overlap only: with
    500 and 50, pages of 500, 501, 950 and 951 tokens give 1, 2, 2 and 3 windows.
    """
    last = F.greatest(n_tokens - F.lit(overlap + 1), F.lit(0))
    return F.sequence(F.lit(0), last, F.lit(size - overlap))


def sha256_hex(c: Column) -> Column:
    """SHA-256 of a binary column, or of a string's UTF-8 bytes, as 64 lower-case hex digits."""
    return F.sha2(c, 256)


def short_hash(text: Column, digits: int = 16) -> Column:
    """First ``digits`` hex digits of the SHA-256 of the text's UTF-8 bytes."""
    return F.substring(F.sha2(F.encode(text, "UTF-8"), 256), 1, digits)
