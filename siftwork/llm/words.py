"""Arrow batches of texts as numbered words, so that per-word work is done once for each distinct word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``max_bytes``; a longer text forms a run of its own.  Nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts[at:to]
        at = to


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(number of each word in turn, words in each text, distinct words); words end at ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    flat = pc.list_flatten(split)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not filled.all():
        before = np.concatenate([[0], np.cumsum(filled)])
        ends = np.cumsum(counts)
        counts = before[ends] - before[ends - counts]
        flat = flat.filter(pa.array(filled))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), counts, coded.dictionary
