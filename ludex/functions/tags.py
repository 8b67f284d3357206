"""Parsing of the catalog's tag-list literals such as ``['Dice Rolling', 'Set Collection']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_tags() -> Column:
    return F.array().cast("array<string>")


#: A string in either kind of quotes, and a whole list of them. Possessive quantifiers never
#: go back, so that long lists need no deep stack.
QUOTED = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
QUOTED_LIST = rf"^\[\s*+{QUOTED}(?:\s*+,\s*+{QUOTED})*+\s*+\]$"


def parse_tag_list(c: Column) -> Column:
    """Lenient rule: every comma separates tags, and apostrophes and outer brackets do not count.

    A NULL, blank or ``[]`` literal gives an empty array, never NULL. Tags that
    hold a comma are split in two, and double quotes stay part of the tag; use
    :func:`parse_tag_list_quote_aware` to keep such tags whole.
    """
    literal = F.coalesce(F.trim(c), F.lit(""))
    tags = F.split(F.regexp_replace(literal, r"^\[|\]$|'", ""), r",\s*")
    return F.when(literal.isin("", "[]"), empty_tags()).otherwise(tags)


def parse_tag_list_quote_aware(c: Column) -> Column:
    """Read the literal as a list of quoted strings in either quote style.

    ``['Bag, Cup, and Pool Building']`` is one tag and ``["Children's Game"]``
    keeps its apostrophe. Spark's JSON reader accepts single-quoted strings, so
    it reads literals that are such a list from end to end; all others follow
    :func:`parse_tag_list`.
    """
    literal = F.trim(c)
    tags = F.from_json(F.when(literal.rlike(QUOTED_LIST), literal), "array<string>", {"allowSingleQuotes": "true"})
    return F.coalesce(tags, parse_tag_list(c))
