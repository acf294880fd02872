"""Words of a text and 64-bit codes of word windows, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# ASCII letters become lower case; every ASCII character but letters and digits becomes a space.
_ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).translate(_LOWER))
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def plain_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space (U+0009-U+000D and U+0020), as UTF-8."""
    return text.encode("utf-8", "replace").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """:func:`plain_words` of the text with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_LOWER).split() if text else []


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_ALPHANUMERIC).split() if text else []


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread each code over all 64 bits (the splitmix64 finaliser)."""
    codes = codes + np.uint64(_BASE)
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for each run of ``width`` consecutive codes, at the run's first position.

    Equal runs have equal codes wherever they stand.  Codes of runs of length
    1, 2, 4, ... are combined, so the cost grows with the logarithm of the
    width.
    """
    count = len(codes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, covered, part, length = None, 0, codes, 1
    while True:
        if width & length:
            if total is None:
                total = part
            else:
                tail = part[covered:]
                total = total[:len(tail)] + tail * np.uint64(pow(_BASE, covered, _MASK + 1))
            covered += length
        if covered == width:
            return mixed(total[:count])
        part = part[:-length] + part[length:] * np.uint64(pow(_BASE, length, _MASK + 1))
        length *= 2


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most so many bytes of text each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + most_bytes, "right"))
        end = max(end, begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end
