"""Document-level text statistics and the derived ratios used by quality filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formlake.llm.batches import (
    CodePointBatch,
    TextSpans,
    in_category,
    map_texts,
    offsets,
    splitmix64,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_letter_words",
    "n_doubled_words",
)


def statistics(text: Column | str) -> Column:
    """Return a struct of :data:`COUNT_COLUMNS` for a text of any length. All counts are 0 for null or empty text.

    Words are delimited by spaces and the control characters from tab to carriage return, and lines by line feeds.
    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 8-gram.
    ``n_letter_words`` counts words that start with a letter, and ``n_doubled_words`` those equal to the previous word.
    """
    return map_texts(
        text, _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )


def compute_ratios(counts: Column) -> dict[str, Column]:
    """Compute length-normalized ratios from the ``counts`` struct. All ratios are 0 for empty text."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "letter_share": ratio("n_letters", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "letter_word_share": ratio("n_letter_words", "n_words"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _compute_counts(texts: list[bytes]) -> pa.Array:
    characters = CodePointBatch(texts)
    code_points = characters.codes.astype(np.intp)
    words = characters.runs(characters.not_blank())
    lines = characters.runs(characters.codes != 0x0A)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_first_occurrence = np.zeros(len(has_word), bool)
    is_first_occurrence[
        np.unique(lines.hashes + splitmix64(lines.owners()), return_index=True)[1]
    ] = True
    is_letter = in_category("L").take(code_points)
    doc_salts = splitmix64(words.owners())
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=words.count(words.ends - words.starts),
        n_symbols=[len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        n_dup_lines=lines.count(has_word & ~is_first_occurrence),
        n_repeat_words=words.count(_in_repeated_window(words, doc_salts)),
        n_lines=lines.count(has_word),
        n_letters=characters.count(is_letter),
        n_capitals=characters.count(in_category("Lu").take(code_points)),
        n_digits=characters.count(in_category("N").take(code_points)),
        n_punctuation=characters.count(in_category("P").take(code_points)),
        n_letter_words=words.count(is_letter[words.starts]),
        n_doubled_words=words.count(
            np.diff(words.hashes + doc_salts, prepend=np.uint64(0)) == 0
        ),
    )


def _in_repeated_window(words: TextSpans, doc_salts: np.ndarray) -> np.ndarray:
    hashes, is_complete = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    keys = (hashes + doc_salts)[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[order[duplicate_indices]]] = is_repeated[
        starts[order[duplicate_indices + 1]]
    ] = True
    prefix_sums = offsets(np.pad(is_repeated, (REPEAT_WINDOW - 1, 0)))
    return prefix_sums[REPEAT_WINDOW:] > prefix_sums[:-REPEAT_WINDOW]
