"""Words of many texts at once, split and numbered without a Python object for each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 8_000_000
#: Bytes of a text before it is split at blanks: A-Z become lower case.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The same, and all of ASCII but letters and digits becomes blank.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
#: Nothing changes.
AS_WRITTEN = bytes(range(256))


def chunks(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows with up to ``size`` bytes (or ``CHUNK_BYTES``) of ``text`` at a time; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, "text", pc.fill_null(batch.column(at), ""))
        sizes = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + (size or CHUNK_BYTES), side="right")))
            yield batch.slice(first, last - first)
            first = last


def number_words(texts: pa.Array, change: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII blanks: how many each text has, the number of each word, and the distinct words.

    ``change`` maps every byte of the texts first; it must keep the bytes of non-ASCII characters.
    """
    _, offsets, data = texts.buffers()
    changed = pa.py_buffer(data.to_pybytes().translate(change) if data else b"")
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, changed], offset=texts.offset))
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.greater(pc.binary_length(words), 0)
    coded = pc.dictionary_encode(words.filter(some))
    counts = np.bincount(text.filter(some).to_numpy(zero_copy_only=False), minlength=len(texts))
    return counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
