"""Finding licence notices and identifier tags, and what they add up to.

One Aho-Corasick automaton finds all notice phrases in a text's words in a
single pass, another finds identifier tags such as
``SPDX-License-Identifier:`` whose line holds an expression of licence names
joined by AND, OR and WITH.  A shunting-yard parser evaluates the
expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import documents, id_and_text
from barflow.llm.words import text_slices

# Notices that name a kind of reuse, with the label each stands for.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Further notices, words only.
MORE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache-2.0",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
}
TAGS = ["spdx-license-identifier:", "license-expression:"]
# How far a licence restricts reuse, from 0 (free) to 1 (none allowed), by the
# beginning of its name; an unknown licence counts as UNKNOWN.
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "apache": 0.1,
    "isc": 0.1, "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.8, "cc-by-nc": 0.8, "reserved": 1.0,
}
UNKNOWN = 0.5
# An exception granted by WITH takes this much off a licence's restriction.
EXCEPTION_RELIEF = 0.2
BINDING = {"or": 1, "and": 2, "with": 3}

# Bytes of words in lower case, all others as spaces: words hold letters, digits and non-ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))
_EXPRESSION = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")


def restriction(name: str) -> float:
    """How far the named licence restricts reuse; the longest known beginning counts."""
    known = [start for start in RESTRICTION if name.startswith(start)]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN


def evaluate_expression(expression: str) -> tuple[list[str], float] | None:
    """Licences named in an expression and how far it restricts reuse.

    With OR the reader picks the freer side, with AND both hold, and WITH
    adds an exception to the licence before it.  None when the text is not
    an expression.
    """
    names, values, waiting = [], [], []

    def apply() -> bool:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right),
                       "with": max(0.0, left - EXCEPTION_RELIEF)}[operator])
        return True

    operand_next = True
    for token in _EXPRESSION.findall(expression.lower()):
        if (token in BINDING or token == ")") == operand_next:
            # A name or "(" where an operator belongs ends the expression.
            if operand_next or not values:
                return None
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                if not apply():
                    return None
            if not waiting:
                break
            waiting.pop()
        elif token in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[token]:
                if not apply():
                    return None
            waiting.append(token)
            operand_next = True
        else:
            if not (waiting and waiting[-1] == "with"):
                names.append(token)
            values.append(restriction(token))
            operand_next = False
    while waiting:
        if not apply():
            return None
    return (names, values[0]) if len(values) == 1 else None


def _automaton(entries: dict[str, object]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, value in entries.items():
        found.add_word(text, (text, value))
    found.make_automaton()
    return found


class LicenseScanner:
    """The two automata, and the scan of one text."""

    def __init__(self):
        phrases = {**BASE_PHRASES, **MORE_PHRASES}
        self.phrases = _automaton({f" {p} ": label for p, label in phrases.items()})
        self.tags = _automaton({t: t for t in TAGS})

    def scan(self, text: str) -> tuple:
        words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split(b" ")
        words = [w for w in words if w]
        # One character per byte, so that places found are places in the bytes.
        spaced = f" {b' '.join(words).decode('latin-1')} "
        places, base, labels, worst, counted, at = [], set(), set(), None, 0, 0
        for end, (phrase, label) in self.phrases.iter(spaced):
            start = end - len(phrase) + 1
            # Matches come by their ends, so a start may lie a little before the last one.
            counted += spaced.count(" ", at, start) if start >= at else -spaced.count(" ", start, at)
            at = start
            labels.add(label)
            worst = max(worst or 0.0, restriction(label))
            if phrase.strip() in BASE_PHRASES:
                places.append(counted)
                base.add(label)
        lowered = text.lower() if "icense-" in text or "ICENSE-" in text else ""
        for end, _ in self.tags.iter(lowered):
            line = lowered[end + 1:].partition("\n")[0]
            result = evaluate_expression(line)
            if result:
                labels.update(result[0])
                worst = max(worst or 0.0, result[1])
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), worst or 0.0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: its words, the base notices' places, all labels, and a score.

    ``n_base`` counts every place of a base phrase; ``first_word`` and
    ``last_word`` are the first words of the first and the last one, null
    without any.  ``score`` is how far the document's notices restrict its
    reuse, 0 without a notice.  A null text counts as empty.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64()),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in text_slices(batches):
            found = [scanner.scan(text or "") for text in batch.column("text").to_pylist()]
            columns = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))],
                schema=schema)

    return id_and_text(docs).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document of a data folder."""
    return scan_licenses(documents(spark, root))
