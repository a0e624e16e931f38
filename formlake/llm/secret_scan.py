"""Detection of secrets by format, and of passwords by context and estimated strength.

Three kinds are detected by format alone, using leftmost, non-overlapping matches within each kind:

``assign``
    A password, secret, token or API key set to six or more plain characters. The span covers the name and value.
``access``
    An access key id: ``AKIA`` followed by at least 16 uppercase letters or digits.
``hex``
    At least 24 lowercase hex digits.

Passwords also appear in URLs, command lines and sentences, and can contain any character. Most values in these
contexts are placeholders or ordinary words, which are easy to guess. Such a value is therefore reported as a
fourth kind, ``password``, only if its guess cost is high enough and no other finding covers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from formlake.llm.batches import map_texts
from formlake.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

SECRET_FORMATS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
SECRET_KINDS = (*SECRET_FORMATS, "password")

_MIN_VALUE_LENGTH = 6
_SECRET_NAME = (
    r"(?i:pass(?:word|wd|phrase|code)|(?:\b|_)(?:pwd|pass)|secret|token|credentials?"
    r"|(?:api|access|secret|private)[_-]?key)"
)
_QUOTED_VALUE = r""""([^"\n]+)"|'([^'\n]+)'"""
_UNQUOTED_VALUE = r"""([^\s"']*[^\s"',;.)\]}])"""
# Contexts in which a credential is expected. Whichever capture group matches holds the value.
CONTEXT_PATTERNS = (
    rf"""{_SECRET_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})""",
    rf"--{_SECRET_NAME} +(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"""(?i:authorization["']?: *["']?(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)""",
)
# In a sentence, the next word counts as a value only if it is quoted or is not purely alphabetic.
SENTENCE_PATTERN = (
    rf"{_SECRET_NAME} (?i:is|was):? +(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
)

_FORMAT_REGEXES = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in SECRET_FORMATS.items()
}
_CONTEXT_REGEXES = [re.compile(pattern, re.ASCII) for pattern in CONTEXT_PATTERNS]
_SENTENCE_REGEX = re.compile(SENTENCE_PATTERN, re.ASCII)
_PREFILTER_PATTERN = "|".join(
    [*SECRET_FORMATS.values(), *CONTEXT_PATTERNS, SENTENCE_PATTERN]
)
# Variables, templates and function calls reference a secret without exposing its value.
_REFERENCE_REGEX = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|<[^>]*>$|%\(|[A-Za-z_.]+[(\[](?:[A-Za-z_.]*$)"
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log10_guesses": pa.float64(),
        "pieces": pa.string(),
    }
)


class Finding(NamedTuple):
    """A half-open span in code points. Values detected by context also carry their guess cost and segment kinds."""

    kind: str
    start: int
    end: int
    log10_guesses: float | None = None
    pieces: str | None = None


class SecretScanner:
    """Scans for secrets. Passwords must take at least ``10 ** least_cost`` guesses, with ``words`` tried in order."""

    def __init__(self, least_cost: float = 6.0, words: Sequence[str] = COMMON_WORDS):
        self.least_cost = least_cost
        self.guess_cost = GuessCostEstimator(words)

    def findings(self, text: Column | str) -> Column:
        """Return an array of :class:`Finding` sorted by start, then kind; empty for a null or empty text.

        Texts and values are never truncated. This is a plain column expression, so duplicate rows get the same
        result, other columns are ignored, and empty input produces empty output.
        """
        return_type = "array<struct<kind string, start bigint, end bigint, log10_guesses double, pieces string>>"
        return map_texts(
            text,
            lambda texts: pa.array(self._scan(texts), pa.list_(_FINDING_TYPE)),
            return_type,
        )

    def redacted(self, text: Column | str, replacement: str = "[SECRET]") -> Column:
        """Replace each finding, or group of overlapping findings, with ``replacement``. Nulls are preserved."""

        def redact(texts: list[bytes]) -> pa.Array:
            redacted_texts = [
                _redact(text, findings, replacement)
                for text, findings in zip(texts, self._scan(texts))
            ]
            return pa.array(redacted_texts, pa.string())

        return F.when(F.isnotnull(text), map_texts(text, redact, "string"))

    def find(self, text: str) -> list[Finding]:
        findings = []
        for kind, pattern in _FORMAT_REGEXES.items():
            for match in pattern.finditer(text):
                if not pattern.groups:
                    findings.append(Finding(kind, *match.span()))
                elif len(match[1]) >= _MIN_VALUE_LENGTH:
                    findings.append(
                        Finding(kind, *match.span(), *self._strength(match[1]))
                    )
        covered = bytearray(len(text))
        for finding in findings:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
        for start, end in _find_context_value_spans(text):
            if (
                end - start >= _MIN_VALUE_LENGTH
                and 0 in covered[start:end]
                and not _REFERENCE_REGEX.match(text[start:end])
            ):
                cost, segment_kinds = self._strength(text[start:end])
                if cost >= self.least_cost:
                    findings.append(
                        Finding("password", start, end, cost, segment_kinds)
                    )
                    covered[start:end] = b"\1" * (end - start)
        return sorted(
            findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def _scan(self, texts: list[bytes]) -> list[list[Finding]]:
        """Scan a batch, using a single regex prefilter pass to skip the many texts that match no pattern."""
        has_match = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
        ).to_pylist()
        return [
            self.find(text.decode(errors="replace")) if flag else []
            for text, flag in zip(texts, has_match)
        ]

    def _strength(self, value: str) -> tuple[float, str]:
        cost, segments = self.guess_cost.cheapest(value)
        return cost, "+".join(dict.fromkeys(segment.kind for segment in segments))


def spans_as_text(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _find_context_value_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_REGEXES:
        yield from (match.span(match.lastindex) for match in pattern.finditer(text))
    for match in _SENTENCE_REGEX.finditer(text):
        if (
            not (match[_SENTENCE_REGEX.groups] or "")
            .rstrip("!?:")
            .replace("-", "")
            .isalpha()
        ):
            yield match.span(match.lastindex)


def _redact(encoded: bytes, findings: list[Finding], replacement: str) -> str:
    text = encoded.decode(errors="replace")
    parts = []
    cursor = 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], replacement]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
