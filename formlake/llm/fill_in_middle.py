"""The fill-in-the-middle (FIM) transformation, used to train a left-to-right model to infill text.

Each text is split at two random points, and the middle is moved to the end, with a sentinel before each piece
(Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022):

``psm``
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
``spm``
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
``plain``
    The unchanged text.

Split points fall between code points, words or lines, and are found without decoding or tokenising the text. Every
byte in a batch is classified by the character it starts, and the classes are stored in one wavelet matrix. Summing the
ranks of the classes that start a unit gives the number of boundaries before any position, and so each text's length.
A split point is then a select query if only one class starts the unit, and otherwise a binary search on the summed
ranks. The UDF returns only these offsets: the random draws and the rearranged texts are column expressions, and no
shuffle is needed.

A model never sees the prefix of a very long text together with its middle. The same boundaries can therefore be used
to first chunk a text into *contexts* of bounded size, each of which is transformed independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.batches import (
    bisect_counts,
    offsets,
    configure_text_processing,
    ranges,
    slices,
    to_struct_array,
    encode_utf8,
)
from formlake.llm.wavelet_matrix import WaveletMatrix

# Byte classes: a UTF-8 continuation byte, or the first byte of an ordinary character, a word or a line.
CONTINUATION, ORDINARY, OPENS_WORD, OPENS_LINE = range(4)

# The byte classes that a split point may precede, for each unit type.
UNITS = {
    "code_point": (ORDINARY, OPENS_WORD, OPENS_LINE),
    "word": (OPENS_WORD, OPENS_LINE),
    "line": (OPENS_LINE,),
}

_BATCH_BYTES = 4 << 20
_CUTS = "n_units bigint, prefix_chars bigint, middle_chars bigint, prefix_bytes int, middle_bytes int"


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_distinct(self) -> bool:
        """Check that no sentinel contains another or can be formed by a sentinel and its adjacent text."""
        is_nested = any(left in right for left, right in permutations(self, 2))
        pairs = product(self, repeat=2)
        return not is_nested and not any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        )


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using the suffix-first format for ``spm_percent`` of those.

    A ``unit`` is a ``code_point``, a ``line`` including its line feed, or a ``word`` including trailing whitespace on
    the same line; a line's leading whitespace counts as a word. All randomness comes from the SHA-256 of
    ``<seed>:<doc_id>``, so task retries are deterministic. Change ``seed`` to get new split points for another epoch.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()

    def __post_init__(self):
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                f"The unit must be one of {tuple(UNITS)}, and percentages lie from 0 to 100"
            )
        if not self.sentinels.are_distinct():
            raise ValueError(
                "Texts with these sentinels couldn't be restored, since the sentinels overlap"
            )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc, text, form, n_units, prefix_chars, middle_chars)`` for each row of ``docs``.

        ``text`` is the transformed text, and the ``doc`` struct holds all other columns, whatever their names. Both
        split points are uniform over the ``n_units + 1`` boundaries, so any piece may be empty; equal split points give
        an empty middle. Lengths are in code points, and are null for a ``plain`` text. A text stays plain if it is
        empty or contains a sentinel.

        Null texts and ids are treated as empty strings, and texts are split as a whole regardless of length.
        Duplicate rows get identical results, and an empty input gives an empty output.
        """
        return self._rearranged(_encode_docs(docs), F.lit(""))

    def apply_in_contexts(self, docs: DataFrame, max_units: int) -> DataFrame:
        """Like :meth:`apply_to`, but transform each chunk of ``max_units`` units, numbered from 0 in ``context``.

        The last context holds the remainder, and an empty text has one context. Each context is seeded separately. The
        first uses the document's seed, so a text that fits in one context is split exactly as by :meth:`apply_to`.
        Restoring and concatenating the contexts gives the original text.
        """
        if max_units < 1:
            raise ValueError("A context must hold at least one unit")

        def chunk_texts(texts: pa.Array) -> pa.Array:
            batches = slices(texts, _BATCH_BYTES)
            return pa.concat_arrays(
                [split_into_contexts(batch, max_units, self.unit) for batch in batches]
            )

        contexts = F.posexplode(
            F.arrow_udf(chunk_texts, "array<binary>")("bytes")
        ).alias("context", "bytes")
        salt = F.when(F.col("context") > 0, F.format_string("/%d", "context"))
        return self._rearranged(_encode_docs(docs).select("doc", contexts), salt)

    def _rearranged(self, encoded_df: DataFrame, salt: Column) -> DataFrame:
        digest = F.sha2(
            F.concat_ws(
                "", F.lit(f"{self.seed}:"), F.col("doc.doc_id").cast("string"), salt
            ),
            256,
        )
        random_ints = F.array(
            *(
                F.conv(F.substring(digest, pos, 8), 16, 10).cast("bigint")
                for pos in (1, 9, 17, 25)
            )
        )
        draws_df = encoded_df.withColumn("draws", random_ints)
        passthrough_cols = encoded_df.drop("bytes").columns
        text_bytes, draws, splits, form = map(F.col, ("bytes", "draws", "cuts", "form"))
        is_plain = (F.length(text_bytes) == 0) | (draws[2] % 100 >= self.percent)
        for sentinel in self.sentinels:
            is_plain |= text_bytes.cast("string").contains(sentinel)
        splits_df = draws_df.select(
            *passthrough_cols,
            text_bytes,
            F.when(is_plain, "plain")
            .when(draws[3] % 100 < self.spm_percent, "spm")
            .otherwise("psm")
            .alias("form"),
            F.arrow_udf(self._find_cuts, _CUTS)(text_bytes, draws[0], draws[1]).alias(
                "cuts"
            ),
        )

        def slice_with_sentinel(sentinel: str, *substr_args: Column) -> list[Column]:
            return [F.lit(sentinel.encode()), F.substr(text_bytes, *substr_args)]

        prefix = slice_with_sentinel(
            self.sentinels.prefix, F.lit(1), splits.prefix_bytes
        )
        middle = slice_with_sentinel(
            self.sentinels.middle, splits.prefix_bytes + 1, splits.middle_bytes
        )
        suffix = slice_with_sentinel(
            self.sentinels.suffix,
            splits.prefix_bytes + splits.middle_bytes + 1,
            F.length(text_bytes),
        )
        psm = F.concat(*prefix, *suffix, *middle)
        spm = F.concat(*suffix, *prefix, *middle)
        text = (
            F.when(form == "psm", psm)
            .when(form == "spm", spm)
            .otherwise(text_bytes)
            .cast("string")
        )
        length_cols = (
            F.when(form != "plain", splits[name]).alias(name)
            for name in ("prefix_chars", "middle_chars")
        )
        return splits_df.select(
            *passthrough_cols, text.alias("text"), "form", "cuts.n_units", *length_cols
        )

    def restore(self, text: Column, form: Column) -> Column:
        """Reconstruct the original text from the ``text`` and ``form`` returned by :meth:`apply_to`."""

        def extract_piece(sentinel: str) -> Column:
            piece = F.substring_index(text, sentinel, -1)
            for other in self.sentinels:
                piece = (
                    piece if other == sentinel else F.substring_index(piece, other, 1)
                )
            return piece

        ordered_sentinels = (
            self.sentinels.prefix,
            self.sentinels.middle,
            self.sentinels.suffix,
        )
        return F.when(form == "plain", text).otherwise(
            F.concat(*map(extract_piece, ordered_sentinels))
        )

    def _find_cuts(
        self, texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        results = []
        for batch in slices(texts, _BATCH_BYTES):
            results.append(find_split_points(batch, draws[:, : len(batch)], self.unit))
            draws = draws[:, len(batch) :]
        return pa.concat_arrays(results)


def _encode_docs(docs: DataFrame) -> DataFrame:
    configure_text_processing(docs.sparkSession)
    return docs.select(
        F.struct("*").dropFields("text").alias("doc"),
        encode_utf8("text").alias("bytes"),
    )


def classify_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Classify each byte of the concatenated UTF-8 texts in ``data``, which begin at the offsets in ``starts``."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_line_feed = data[:-1] == 0x0A
    classes = ((data & 0xC0) != 0x80).view(np.uint8)
    # Each class is a special case of the previous one, so summing the conditions gives the class.
    classes[1:] += (is_whitespace[:-1] & ~is_whitespace[1:]) | after_line_feed
    classes[1:] += after_line_feed
    classes[starts[starts < len(data)]] = OPENS_LINE
    return classes


class UnitBoundaries:
    """An index of the unit boundaries in a batch of binary ``texts``, which are concatenated in ``data``."""

    def __init__(self, texts: pa.Array, unit: str):
        bounds = offsets(pc.binary_length(texts).to_numpy())
        self.starts = bounds[:-1]
        self._ends = bounds[1:]
        self._unit = unit
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar(b"", texts.type)
        )
        self.data = concatenated[0].as_buffer()
        self._matrix = WaveletMatrix(
            classify_bytes(np.frombuffer(self.data, np.uint8), self.starts),
            OPENS_LINE.bit_length(),
        )
        self._earlier = self.before(bounds)
        self.n_units = np.diff(self._earlier)

    def before(self, positions: np.ndarray, unit: str | None = None) -> np.ndarray:
        """Count the units that start before each of ``positions``. Pass ``unit`` to count a different unit type."""
        return sum(
            self._matrix.rank(byte_class, positions)
            for byte_class in UNITS[unit or self._unit]
        )

    def after(self, counts: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the first ``counts`` units end in the texts at ``text_indices``."""
        target_ranks = self._earlier[text_indices] + counts
        ends = self._ends[text_indices]
        if len(UNITS[self._unit]) > 1:
            return bisect_counts(
                self.before, target_ranks, self.starts[text_indices], ends
            )
        positions = np.broadcast_to(ends, target_ranks.shape).copy()
        in_bounds = counts < self.n_units[text_indices]
        positions[in_bounds] = self._matrix.select(
            *UNITS[self._unit], target_ranks[in_bounds]
        )
        return positions


def find_split_points(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.StructArray:
    """Return the unit count and prefix and middle lengths of each binary text, given its column of two ``draws``."""
    boundaries = UnitBoundaries(texts, unit)
    n_units = boundaries.n_units
    split_points = boundaries.after(
        np.sort(draws % (n_units + 1), axis=0), np.arange(len(texts))
    )
    edges = np.vstack([boundaries.starts, split_points])
    n_chars = np.diff(boundaries.before(edges, "code_point"), axis=0)
    n_bytes = np.diff(edges, axis=0).astype(np.int32)
    return to_struct_array(
        n_units=n_units,
        prefix_chars=n_chars[0],
        middle_chars=n_chars[1],
        prefix_bytes=n_bytes[0],
        middle_bytes=n_bytes[1],
    )


def split_into_contexts(texts: pa.Array, max_units: int, unit: str) -> pa.ListArray:
    """Split each of the binary ``texts`` into chunks of ``max_units`` units plus a remainder, sharing one buffer."""
    boundaries = UnitBoundaries(texts, unit)
    n_contexts = np.maximum(-(-boundaries.n_units // max_units), 1)
    starts = boundaries.after(
        ranges(0, n_contexts) * max_units, np.arange(len(texts)).repeat(n_contexts)
    )
    bounds = pa.py_buffer(np.append(starts, len(boundaries.data)).astype(np.int32))
    contexts = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, bounds, boundaries.data]
    )
    return pa.ListArray.from_arrays(offsets(n_contexts).astype(np.int32), contexts)
