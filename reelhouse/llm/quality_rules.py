"""Line-first quality rules.

Every line is judged by itself: too much punctuation, a navigation bar, site
boilerplate, or a repeat of an earlier line.  Failing lines are removed, and a
document that loses too much of its text with them is rejected.  Document-level
minimums (enough words, little repeated phrasing) are checked beside that.

One pass over the texts, no shuffle: a document is judged wherever its
partition is read, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import CONTINUATION, WHITE_SPACE, text_bytes

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = string.punctuation.encode()
# Bars between the entries of a navigation line; a closing guillemet is none where one opens a quotation.
SEPARATORS = re.compile(r"\s(?:[|>]|»|•)+\s".encode())
OPENING_QUOTE = "«".encode()
# Phrases of site furniture; a short line holding one of them is boilerplate.
BOILERPLATE = re.compile(
    rb"(?i)all rights reserved|cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)"
    rb"|enable javascript|javascript is disabled|subscribe to our newsletter|click here|skip to (main )?content"
    rb"|back to top|share (this|on) (page|facebook|twitter)|powered by|sign (in|up) (to|for)")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    ``max_punctuation`` is the share of a line's characters that may be ASCII
    punctuation, for lines of at least ``judged_words`` words.  A line with
    ``min_separators`` bars between entries of up to ``entry_words`` words on average
    is navigation.  Boilerplate
    phrases count in lines of up to ``boilerplate_words`` words.  A document is
    rejected if its removed lines held more than ``max_lost`` of its word
    characters, if it has fewer than ``min_words`` words, or if more than
    ``max_repeated`` of its words lie in repeated three-word phrases.
    """

    max_punctuation: float = 0.15
    judged_words: int = 5
    min_separators: int = 3
    entry_words: int = 4
    boilerplate_words: int = 20
    max_lost: float = 0.3
    min_words: int = 50
    max_repeated: float = 0.5


def failing_rule(line: bytes, rules: LineRules) -> str | None:
    """The first rule that a line breaks, or None."""
    words = len(line.split())
    if not words:
        return None
    if words >= rules.judged_words:
        letters = len(line.translate(None, WHITE_SPACE))
        if letters - len(line.translate(None, PUNCTUATION + WHITE_SPACE)) > rules.max_punctuation * letters:
            return "punctuation"
    bars = len(SEPARATORS.findall(line)) if OPENING_QUOTE not in line else 0
    if bars >= rules.min_separators and words - bars <= rules.entry_words * (bars + 1):
        return "navigation"
    if words <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word phrase found at least twice, the first time included."""
    phrases = list(zip(words, words[1:], words[2:]))
    if len(set(phrases)) == len(phrases):
        return 0
    counts, total, covered_to = Counter(phrases), 0, 0
    for at, phrase in enumerate(phrases):
        if counts[phrase] > 1:
            total += at + 3 - max(at, covered_to)
            covered_to = at + 3
    return total


def judge(text: bytes, rules: LineRules) -> tuple[dict, bytes]:
    """The measurements and verdict of one text, and the text without failing lines."""
    words = text.split()
    left, seen, repeats, lost, failed = [], set(), 0, 0, 0
    for line in text.split(b"\n"):
        content = line.strip(WHITE_SPACE)
        again = bool(content) and line in seen
        seen.add(line)
        repeats += again
        if again or failing_rule(line, rules):
            failed += 1
            lost += len(line.translate(None, WHITE_SPACE))
        else:
            left.append(line)
    size = len(text.translate(None, WHITE_SPACE))
    repeated = repeated_words(words)
    base_failed = len(words) < rules.min_words or repeated > rules.max_repeated * len(words)
    row = {
        "n_words": len(words),
        "word_chars": len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": repeats,
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": not base_failed and lost <= rules.max_lost * size,
        "n_failed_lines": failed,
        "lost_share": lost / size if size else 0.0,
    }
    return row, b"\n".join(left)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, n_failed_lines long, lost_share double")


def assess(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document row: ``doc_id``, its measurements and the verdict ``kept``.

    A null text counts as an empty one and is rejected for having no words.
    Repeated rows are judged alike, each by itself; further columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text or b"", rules)[0] for text in text_bytes(batch.column(1))]
            columns = [pa.array([x[name] for x in found], kind) for name, kind in ARROW_MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(n for n, _ in ARROW_MEASURES)])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {id_type}, {MEASURES}")


ARROW_MEASURES = [(name, {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[kind])
                  for name, kind in (column.split() for column in MEASURES.split(", "))]


def clean(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their failing lines removed, in the columns given.

    ``n_chars``, where present, is set to the new length.  An empty table gives
    an empty one.
    """
    at = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text or b"", rules) for text in text_bytes(batch.column(at))]
            cleaned = pa.array([text for _, text in found], pa.binary()).cast(batch.schema.field(at).type)
            keep = pa.array([row["kept"] for row, _ in found], pa.bool_())
            yield batch.set_column(at, batch.schema.field(at), cleaned).filter(keep)

    out = docs.mapInArrow(rows, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out
