"""Cutting many texts into words at once, as Arrow arrays over one buffer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# A byte that no UTF-8 text holds.  It stands for the end of a text, and of anything else that a table maps to it.
END = b"\xff"


def split_words(texts: Sequence[bytes], table: bytes) -> pa.Array:
    """All words of ``texts`` in order, each with a space behind it, and ``END`` with its space before and after every text.

    ``table`` says what each byte becomes (see ``bytes.translate``): words are what
    then stands between spaces, and a byte that becomes ``END`` is a word by itself.
    """
    joined = END + END.join(texts) + END
    joined = np.frombuffer(joined.translate(table).replace(END, b" " + END + b" "), np.uint8)
    blank = joined == 32
    after_blank = np.concatenate([[True], blank[:-1]])
    data = joined[~(blank & after_blank)]
    ends = np.flatnonzero(data == 32) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
