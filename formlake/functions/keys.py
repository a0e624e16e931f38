"""Deterministic row keys, so that a row gets the same id on every extraction.

Spark supports neither SHAKE-256 nor base85, so this is the only flattening step that runs in Python.
Only the hash input is sent to the Python workers, in Arrow batches.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KeyScheme = Callable[[Column], Column]

# The RFC 1924 base85 alphabet, ordered by digit value.
BASE85_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz!#$%&()*+-;<=>?@^_`{|}~"

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _encode_base85(data: bytes) -> bytes:
    words = np.frombuffer(data, ">u4").astype(np.uint32)
    digits = words[:, None] // 85 ** np.arange(4, -1, -1, dtype=np.uint32) % 85
    return np.frombuffer(BASE85_DIGITS, np.uint8)[digits].tobytes()


def _encode_hex(data: bytes) -> bytes:
    return data.hex().encode("ascii")


def digest_key(
    text: Column, size: int = 20, encoding: str = "base85", algorithm: str = "shake_256"
) -> Column:
    """Hash UTF-8 ``text`` and encode the first ``size`` digest bytes as base85 or hex. Nulls are preserved.

    ``algorithm`` can be any of :data:`hashlib.algorithms_guaranteed`.
    """
    if encoding not in ("base85", "hex"):
        raise ValueError(f"Unknown key encoding {encoding!r}")
    if encoding == "base85" and size % 4:
        raise ValueError("A base85 key needs a size that is a multiple of four")
    fixed_size = hashlib.new(algorithm).digest_size
    if size < 1 or 0 < fixed_size < size:
        raise ValueError(f"{algorithm} can't give {size} bytes")
    encode = _encode_base85 if encoding == "base85" else _encode_hex
    key_length = len(encode(bytes(size)))

    @F.arrow_udf(StringType())
    def hash_keys(texts: pa.Array) -> pa.Array:
        hasher = getattr(hashlib, algorithm)
        non_null_texts = texts.drop_null().to_numpy(zero_copy_only=False)
        if fixed_size:
            digests = [hasher(value).digest()[:size] for value in non_null_texts]
        else:
            digests = [hasher(value).digest(size) for value in non_null_texts]
        encoded = pa.py_buffer(encode(b"".join(digests)))
        keys = pa.Array.from_buffers(
            pa.binary(key_length), len(non_null_texts), [None, encoded]
        )
        null_keys = pa.nulls(len(texts), keys.type)
        return pc.replace_with_mask(null_keys, texts.is_valid(), keys).cast(pa.string())

    return hash_keys(text.cast("binary"))


def long_key(text: Column) -> Column:
    """Return the 25-character key used in the warehouse."""
    return digest_key(text, 20, "base85")


def short_key(text: Column) -> Column:
    """Return the 10-digit hex key used for snapshots and legacy rows. Collisions are possible at this length."""
    return digest_key(text, 5, "hex")


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash as a struct of ``low`` and ``high``, for comparing values without shuffling them.

    Spark's hash skips nulls, so each column's null flag is hashed as well.
    """
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("low", "high"))
    )


def hidden_item_hash_input(form_id: Column, field_name: Column) -> Column:
    """Build the hash input for a hidden field's id, since the service doesn't assign one."""
    return F.concat(form_id, F.lit("hidden"), field_name)


def answer_hash_input(
    form_id: Column, response_id: Column, field_or_hidden_name: Column
) -> Column:
    """Build the hash input for an answer's id."""
    return F.concat(form_id, response_id, field_or_hidden_name)
