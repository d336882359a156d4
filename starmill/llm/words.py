"""Words of many texts at once, with Arrow's text kernels.

A word is a run of a-z (A-Z are lower-cased), 0-9 and characters outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Text taken apart at once; a longer text is taken apart alone.
TEXT_BYTES = 2_000_000


class Words(NamedTuple):
    """The distinct words of some texts, and for every word in order its place
    among them and the number of its text."""

    distinct: list[bytes]
    word: np.ndarray
    text: np.ndarray


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def words_in(texts: pa.Array) -> Words:
    """NULL has no words."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts).cast(pa.binary()), pattern=_BETWEEN)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.greater(pc.binary_length(words), 0)  # a text can begin or end between words
    coded = pc.dictionary_encode(words.filter(some))
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64),
                 text.filter(some).to_numpy(zero_copy_only=False).astype(np.int64))
