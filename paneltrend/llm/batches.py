"""Cutting Arrow batches of texts into parts of bounded size, so that a task's memory has a bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20  # text handled at once; a longer text is a part of its own


def parts(batches: Iterator[pa.RecordBatch], part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in turn, cut so that the texts in the first column of a part hold about ``part_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // part_bytes
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
