"""Pure-Python reference hashes and text metrics, so tests can compute expected results without the library."""

import re
import unicodedata
from collections import Counter
from itertools import pairwise

UINT64_MASK = 2**64 - 1


def splitmix64(value):
    value = value + 0x9E3779B97F4A7C15 & UINT64_MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return value ^ value >> 31


def hash_word(word, offset):
    total = sum(
        (ord(char) + offset) * (splitmix64(position) | 1)
        for position, char in enumerate(word)
    )
    return splitmix64(total).to_bytes(8, "little")


def plain_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_quality_metrics(text):
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated_words = plain_counts(text)
    words = text.split()
    n_lines = sum(bool(line.strip()) for line in text.split("\n"))

    def count_chars(category):
        return sum(unicodedata.category(char).startswith(category) for char in text)

    ratios = {
        "n_words": (n_words, 1),
        "word_length": (n_chars, n_words),
        "line_length": (n_words, n_lines),
        "symbol_share": (n_symbols, n_chars),
        "letter_share": (count_chars("L"), n_chars),
        "digit_share": (count_chars("N"), n_chars),
        "punctuation_share": (count_chars("P"), n_chars),
        "capital_share": (count_chars("Lu"), count_chars("L")),
        "letter_word_share": (sum(word[0].isalpha() for word in words), n_words),
        "doubled_word_share": (
            sum(left == right for left, right in pairwise(words)),
            n_words,
        ),
        "repeat_word_share": (n_repeated_words, n_words),
        "dup_line_share": (n_dup_lines, n_lines),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }
