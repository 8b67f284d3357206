"""Licence tags and notices in texts, with the licence expressions that tags hold.

One Aho-Corasick automaton finds identifier tags and notice phrases at once. A
tag's expression, such as ``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is turned
into postfix order by a shunting-yard parser and evaluated against the licences
that the user of the texts accepts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ludex.llm.batches import text_slices
from ludex.sources.tables import read_table

#: Phrases that count in every scan, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further notices, and their labels.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "eclipse public license": "epl",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: The tag that announces a licence expression, as words.
TAG = "spdx license identifier"

#: Licence families that the evaluation accepts, by the start of an identifier.
ACCEPTED = ("mit", "apache", "bsd", "isc", "cc-by-4", "cc-by-3", "cc0", "unlicense", "zlib")

#: Weights of a tag and of a notice as evidence of a licence.
TAG_EVIDENCE, NOTICE_EVIDENCE = 0.9, 0.6

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")
#: Lower-cases A-Z and turns every other ASCII byte but letters and digits into a space.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def postfix(expression: str) -> list[str]:
    """The expression's identifiers and operators in postfix order; [] if it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand = False
    for token in _TOKEN.findall(expression.lower()):
        if token in _PRECEDENCE:
            if not operand:
                return []
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand = False
        elif token == "(":
            if operand:
                return []
            waiting.append(token)
        elif token == ")":
            if not operand:
                return []
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return []
            waiting.pop()
        elif operand:  # prose after the expression
            break
        else:
            output.append(token)
            operand = True
    return [] if not operand or "(" in waiting else output + waiting[::-1]


def accepts(steps: list[str], accepted: tuple[str, ...] = ACCEPTED) -> bool | None:
    """Whether accepted licences alone satisfy a postfix expression; an exception after ``with`` only adds rights."""
    stack: list[bool] = []
    for step in steps:
        if step in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if step == "or" else left and right if step == "and" else left)
        else:
            stack.append(step.startswith(accepted))
    return stack[0] if stack else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | NOTICE_PHRASES).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.add_word(f" {TAG} ", (TAG, None))
    found.make_automaton()
    return found


def scan_text(raw: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """The columns of :func:`scan_licenses` for one text."""
    words = raw.translate(_WORDS).split()
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
    base_places, base, labels, notices, tagged = [], set(), set(), 0, False
    for end, (phrase, label) in automaton.iter(joined):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        notices += 1
        if phrase in BASE_PHRASES:
            base.add(label)
            base_places.append(end - len(phrase) - 1)
    # A place is the number of words before it, counted only in texts that have one.
    starts = [joined.count(" ", 0, at + 1) - 1 for at in (min(base_places), max(base_places))] if base_places else [None] * 2
    accepted, tags = None, 0
    if tagged:
        for expression in _EXPRESSION.findall(raw.translate(_LOWER).decode("utf-8", "replace")):
            if steps := postfix(expression):
                tags += 1
                labels.update(x for i, x in enumerate(steps) if x not in _PRECEDENCE and steps[i + 1 : i + 2] != ["with"])
                accepted = accepts(steps) and accepted is not False
    score = 1 - (1 - TAG_EVIDENCE) ** tags * (1 - NOTICE_EVIDENCE) ** notices
    return len(words), len(base_places), *starts, ",".join(sorted(base)), ",".join(sorted(labels)), score, accepted


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices and tags of every text.

    Words are runs of letters, digits and non-ASCII characters. Returns
    ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases), ``first_word``
    and ``last_word`` (the first and last such place, in words from 0, or NULL),
    ``base_labels`` and ``labels`` (distinct, sorted, joined by commas), ``score``
    (evidence of a licence, 0 to 1) and ``accepted`` (whether accepted licences
    satisfy all tags; NULL without a tag). A NULL or empty text has no words and the score 0.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "accepted"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for rows, data, bounds in text_slices(batches):
            raw = data.tobytes()
            found = zip(*(scan_text(raw[a:b], automaton) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())))
            columns = [pa.array(values, kind) for values, kind in zip(found, types)]
            yield pa.record_batch([rows.column("doc_id"), *columns], ["doc_id", *names])

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, accepted boolean"
    )
    return docs.select("doc_id", "text").mapInArrow(work, schema)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
