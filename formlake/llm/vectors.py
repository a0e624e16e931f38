"""Convert embedding columns to NumPy matrices in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_CELLS = 1 << 21
_MAX_CODE = 2.0**63


class FixedPointQuantiser(NamedTuple):
    """Quantises a component ``c`` to the integer ``floor(scale * c) + offset``, saturating at the 64-bit limits.

    Integer sums are order-independent, so results are the same regardless of how the rows are partitioned.
    """

    scale: float
    offset: int = 0

    def encode(self, components: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (np.floor(self.scale * components) + self.offset).clip(
                -_MAX_CODE, _MAX_CODE
            )


class VectorBatch(NamedTuple):
    """A batch of consecutive vectors: the validity mask ``usable``, and one float64 row per valid vector."""

    usable: np.ndarray
    rows: np.ndarray


def iter_vector_batches(
    vectors: pa.Array,
    quantiser: FixedPointQuantiser | None = None,
    max_rows: int = _MAX_BATCH_CELLS,
) -> Iterator[VectorBatch]:
    """Yield ``vectors`` in batches, masking out null vectors and those with a null or non-finite component.

    Shorter vectors are zero-padded to the width of their batch.
    """
    all_lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    batch_size = min(max_rows, max(_MAX_BATCH_CELLS // all_lengths.max(initial=1), 1))
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        lengths = all_lengths[start : start + batch_size]
        component_mask = np.arange(lengths.max()) < lengths[:, None]
        rows = np.zeros(component_mask.shape)
        rows[component_mask] = (
            batch.flatten()
            .cast(pa.float64(), safe=False)
            .to_numpy(zero_copy_only=False)
        )
        valid_mask = np.asarray(batch.is_valid()) & np.isfinite(rows).all(axis=1)
        width = lengths[valid_mask].max(initial=0)
        rows = rows[valid_mask, :width]
        component_mask = component_mask[valid_mask, :width]
        yield VectorBatch(
            valid_mask, quantiser.encode(rows) * component_mask if quantiser else rows
        )


def pad_or_truncate(values: np.ndarray, width: int, axes: int = 1) -> np.ndarray:
    """Zero-pad or truncate the last ``axes`` axes of ``values`` to ``width``."""
    padding = width - values.shape[-1]
    if padding <= 0:
        return values[(..., *[slice(width)] * axes)]
    return np.pad(values, [(0, 0)] * (values.ndim - axes) + [(0, padding)] * axes)
