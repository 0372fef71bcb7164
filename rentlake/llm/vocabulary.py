"""Distinct words of a batch with their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rentlake.llm.words import Words


def word_texts(words: Words, at: np.ndarray) -> pa.Array:
    """The words numbered ``at`` as strings, as they stand in ``words.data``."""
    size = words.ends[at] - words.starts[at]
    bounds = np.concatenate([[0], np.cumsum(size)])
    places = np.arange(bounds[-1]) + np.repeat(words.starts[at] - bounds[:-1], size)
    return pa.Array.from_buffers(pa.large_string(), len(at), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.data[places])]).cast(pa.string())
