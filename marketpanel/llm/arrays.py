"""Vectorised helpers for ragged arrays, such as words per text, posting lists and grouped rows."""

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG_SPAN = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = lengths.cumsum()
    indices = (starts - ends + lengths).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(column: pa.Array, dtype) -> np.ndarray:
    """Stack a non-empty column of equal-length lists or byte strings as the rows of a matrix."""
    if pa.types.is_list(column.type):
        flat = column.flatten().to_numpy().astype(dtype, copy=False)
    else:
        flat = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return flat.reshape(len(column), -1)


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (lengths + seed).astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = mix64(
        hashes ^ (uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _LOW_BYTES.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]], seed
        )
    return hashes


def build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


def hash_words(
    texts: list[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and each text's offsets into those hashes."""
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    word_boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" "))) + 1
    )
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return hash_spans(data, starts, ends - starts), text_offsets
