"""Line-first cleaning of documents.

Every line is held against punctuation, navigation and boilerplate rules. Lines that
fail are removed, and a document that loses too much of its text that way is rejected.

Defined results: a null text has no words and is rejected; an empty text likewise;
a document of any length is read whole; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField

from eventide.llm.batches import append_columns, table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a UTF-8 character; without them, bytes and code points are equally many.
CONTINUATION = bytes(range(0x80, 0xC0))

#: Two or more marks in a row, as in "now!!" or "win$$$"; an ellipsis is no such run.
MARK_RUN = re.compile(rb"[!?#*$%&~^=]{2,}")
#: What separates the entries of a menu or a breadcrumb trail.
MENU_SEPARATOR = re.compile(rb"(?<=\s)(?:\||>|/|\xc2\xbb|\xe2\x80\xba|\xc2\xb7|\xe2\x80\xa2)(?=\s|$)")
#: Site furniture; matched in short lines only, so prose that mentions it stays. Phrases are
#: whole words: no letter adjoins them, be it ASCII or a two-byte one such as those with accents.
BOILERPLATE = re.compile(
    rb"(?<!\w)(?<![\xc3-\xdf][\x80-\xbf])(?:"
    rb"accept (?:all )?cookies|we use cookies|cookie (?:policy|settings)|privacy policy|terms of (?:use|services?)"
    rb"|all rights reserved|enable javascript|javascript is (?:disabled|required)|skip to (?:main )?content"
    rb"|click here|read more|sign (?:in|up)|log ?in|subscribe (?:now|to our)|share (?:this|on)|back to top"
    rb"|lorem ipsum)(?![\w\xc3-\xdf])", re.IGNORECASE)


@dataclass(frozen=True)
class LineLimits:
    """When a line fails, and how much a document may lose."""

    marked_words: float = 0.2      # share of words with a run of marks, or of symbols per word
    menu_entry_words: float = 3.0  # mean words between separators, at most, in a menu
    boilerplate_words: int = 15    # a line longer than this is prose
    lost_text: float = 0.3         # share of a document's word characters


def count_characters(text: bytes) -> int:
    """Code points outside white space."""
    return len(text.translate(None, CONTINUATION + WHITE_SPACE))


def count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = reach = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, reach)
            reach = start + 3
    return covered


def failed_rule(line: bytes, limits: LineLimits = LineLimits()) -> str | None:
    """The first rule that a line breaks: 'punctuation', 'navigation' or 'boilerplate'."""
    n_words = len(line.split())
    if not n_words:
        return None
    separators = len(MENU_SEPARATOR.findall(line))
    if separators >= 2 and (n_words - separators) / (separators + 1) <= limits.menu_entry_words:
        return "navigation"
    marked = max(len(MARK_RUN.findall(line)), count_symbols(line) / 2)
    if marked > limits.marked_words * n_words:
        return "punctuation"
    if n_words <= limits.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def inspect(text: bytes | None, limits: LineLimits = LineLimits()) -> tuple:
    """Figures of one document, its kept lines and the share of its text that they lack."""
    text = text or b""
    words = text.split()
    seen: set[bytes] = set()
    duplicates, lost, kept = 0, 0, []
    for line in text.split(b"\n"):
        if line in seen:
            duplicates += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
        if failed_rule(line, limits):
            lost += count_characters(line)
        else:
            kept.append(line)
    size = count_characters(text)
    return len(words), size, count_symbols(text), duplicates, repeated_words(words), lost / (size or 1), kept


FIGURES = [StructField(name, LongType()) for name in
           ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


def clean_lines(docs: DataFrame, text: str = "text", limits: LineLimits = LineLimits(),
                min_words: int = 50, max_repeated: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Judge every document, adding its figures, ``base_failed``, ``lost_share`` and ``kept``.

    ``base_failed`` marks documents under ``min_words`` words or with more than
    ``max_repeated`` of their words in repeated passages; they are not kept. With
    ``keep_text``, ``text`` holds the lines that passed; otherwise it is left out.
    """
    def compute(values: list[bytes | None]) -> list:
        rows = [inspect(value, limits) for value in values]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
        columns.append(pa.array([r[5] for r in rows], pa.float64()))
        if keep_text:
            columns.append(pa.array([None if v is None else b"\n".join(r[6]) for v, r in zip(values, rows)],
                                    pa.binary()).cast(pa.string()))
        return columns

    fields = FIGURES + [StructField("lost_share", DoubleType())]
    judged = append_columns(docs, text, fields + [StructField(text, StringType())] * keep_text, compute,
                            drop=() if keep_text else (text,))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("lost_share") <= limits.lost_text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs, keep_text=False).select(
        "doc_id", *(f.name for f in FIGURES), "base_failed", "kept", "lost_share")
