"""Tokenize a corpus with the ``tokenizers`` library, caching token ids to avoid re-encoding words.

If a tokenizer discards whitespace, a text's ids are the concatenated ids of its words. If it is also
case-insensitive, normalizes Latin letters independently and never pre-tokenizes within a run of letters, those
runs can be passed directly to its model. A probe text determines which of these fast paths preserve the ids; if
neither does, each text is encoded whole. Token ids are represented as packed 32-bit integers.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

# Limits worker memory usage without affecting the token ids.
_CACHE_BYTES = 20 << 20

_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Excludes the apostrophe, which starts contraction suffixes, and punctuation used in special tokens.
_SIGNS = '.,;:!?"#$%&()*+-/=@]_'
_LETTERS_THEN_SIGNS = f"^(?P<letters>[{_LETTERS}]+)(?P<signs>[{re.escape(_SIGNS)}]*)$"
_PROBE_TEXTS = (
    " It's  a\tProbe\n\n1 2\r\nof \u0301 white\vspace\f",
    _LETTERS,
    *_LETTERS,
    *(f"x{char}" for char in _SIGNS),
)


class Encoder:
    """Encode texts using a JSON tokenizer ``definition``, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._letter_runs, self._others = _WordCache(
            self._encode_letter_runs
        ), _WordCache(self._encode_whole)
        self._words = _WordCache(self._encode_new_words)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([*_PROBE_TEXTS, *added_tokens]).encode()])
        expected_ids = self._encode_whole(probe)
        self.by_word = _encode_by_word(probe, self._others).equals(expected_ids)
        self.spelling = None
        if self.by_word and tokenizer.normalizer and tokenizer.pre_tokenizer:
            pre_tokenized = map(
                tokenizer.pre_tokenizer.pre_tokenize_str,
                map(tokenizer.normalizer.normalize_str, _LETTERS),
            )
            self.spelling = {
                ord(letter): "".join(dict(splits))
                for letter, splits in zip(_LETTERS, pre_tokenized)
            }
            if not _encode_by_word(probe, self._words).equals(expected_ids):
                self.spelling = None

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return self._encode_whole(texts).to_pylist()
        return _encode_by_word(
            texts, self._words if self.spelling else self._others
        ).to_pylist()

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = self.tokenizer.encode
        encodings = (
            encode(text.decode(errors="replace"), add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(
            words.view(pa.string()), _LETTERS_THEN_SIGNS
        ).flatten()
        prefix_ids = self._letter_runs.look_up(
            pc.ascii_lower(letters.fill_null("")).view(pa.binary())
        )
        remainder_ids = self._others.look_up(
            pc.coalesce(punctuation.view(pa.binary()), words)
        )
        return pc.binary_join_element_wise(prefix_ids, remainder_ids, b"")

    def _encode_letter_runs(self, runs: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        char_map = self.spelling
        normalized = (
            run if run.isascii() else run.translate(char_map)
            for run in runs.view(pa.string()).to_numpy(False)
        )
        return pa.array(
            [
                array("i", [token.id for token in tokenize(run)]).tobytes()
                for run in normalized
            ],
            pa.binary(),
        )


def _encode_by_word(texts: pa.Array, cache: _WordCache) -> pa.Array:
    words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    ids = cache.look_up(words.flatten().view(pa.binary()))
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


class _WordCache:
    """Cache the result of ``encode`` per word. ``slots`` maps each sorted hash to its word's index in the pools."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self.encode = encode
        self.words = _ByteStringPool()
        self.ids = _ByteStringPool()
        self.hashes = np.array([xxh3_64_intdigest(b"")], np.uint64)
        self.slots = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> pa.Array:
        self._make_room()
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(distinct),
        )
        order = np.argsort(hashes)
        insertion_points = np.empty_like(order)
        insertion_points[order] = np.searchsorted(self.hashes, hashes[order])
        slots = self.slots.take(insertion_points, mode="clip")

        misses = order[
            np.asarray(pc.not_equal(self.words.take(slots), distinct))[order]
        ]
        if len(misses):
            slots[misses] = len(self.words) + np.arange(len(misses))
            self.ids.extend(self.encode(distinct.take(misses)))
            self.words.extend(distinct.take(misses))
            self.hashes = np.insert(
                self.hashes, insertion_points[misses], hashes[misses]
            )
            self.slots = np.insert(self.slots, insertion_points[misses], slots[misses])
        return self.ids.take(slots).take(dict_encoded.indices)

    def _make_room(self) -> None:
        """Shrink the cache to its size limit. Evict the newest entries first, as frequent words tend to appear early."""
        while len(self.words.data) + len(self.ids.data) > _CACHE_BYTES:
            length = len(self.words) * 3 // 4
            self.words.truncate(length)
            self.ids.truncate(length)
            self.hashes, self.slots = (
                self.hashes[self.slots < length],
                self.slots[self.slots < length],
            )


class _ByteStringPool:
    """Store byte strings in growable data and offset buffers, avoiding per-string objects. Entry 0 is ``b""``."""

    def __init__(self):
        self.data = bytearray()
        self.bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def extend(self, strings: pa.Array) -> None:
        end_offsets = len(self.data) + np.cumsum(
            pc.binary_length(strings).to_numpy(), dtype=np.int32
        )
        self.bounds.frombytes(end_offsets.tobytes())
        self.data += pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings), b""
        )[0].as_py()

    def truncate(self, length: int) -> None:
        del self.data[self.bounds[length] :], self.bounds[length + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)
