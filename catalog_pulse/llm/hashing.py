"""Vectorised hashing of words and characters for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Bytes of text hashed at a time; the numpy temporaries take about 50 times that.
CHUNK_BYTES = 2_000_000

_IS_BREAK = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random number per byte value, and powers of an odd number that tell positions in a word apart.
_BYTE_VALUES = np.random.default_rng(0).integers(1, 2**64, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def in_order(hashes: np.ndarray) -> np.ndarray:
    """The positions that sort the hashes, equal ones in their order.

    Sorts the upper bits of each hash together with its position, which is several times faster than `argsort`.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & low).astype(np.int64)
    found = hashes[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(hashes, kind="stable")


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, where each occurs first, and for every hash its place among them."""
    order = in_order(hashes)
    found = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = found[1:] != found[:-1]
    place = np.empty(len(hashes), np.int64)
    place[order] = np.cumsum(new) - 1
    return found[new], order[new], place


def lower_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, A-Z lower-cased and a line break after each, and where each text starts."""
    parts = [text.encode("utf-8", "replace") + b"\n" for text in texts]
    starts = np.cumsum([0, *map(len, parts)])
    return _LOWER[np.frombuffer(b"".join(parts), np.uint8)], starts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, in order, and the index of each text's first word.

    The second array has one more entry than there are texts. Words are runs of bytes other than 9-13 and 32.
    """
    text, starts = lower_bytes(texts)
    breaks = np.concatenate([[True], _IS_BREAK[text]])
    begin = np.flatnonzero(breaks[:-1] & ~breaks[1:])
    end = np.flatnonzero(~breaks[:-1] & breaks[1:])
    first = np.searchsorted(begin, starts)
    if not len(begin):
        return np.zeros(0, np.uint64), first
    size = end - begin
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    letters = _BYTE_VALUES[text[~breaks[1:]]] * _POWERS[place & 0xFFFF] + (place >> 16).astype(np.uint64)
    return mixed(np.add.reduceat(letters, np.cumsum(size) - size) + size.astype(np.uint64)), first


def chunks(batches: Iterator[pd.DataFrame], size: int = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """Split batches with a `text` column so that each part has about `size` characters, or one text."""
    for batch in batches:
        part = batch["text"].str.len().cumsum() // size
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def summed_arrays(frame: DataFrame, dtype: str) -> np.ndarray | int:
    """The element-wise sum of the binary column `array` over all rows; 0 if there are none.

    Adds up in 16 tasks, then in one, so the driver receives a single array.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for array in batch["array"]:
                total = total + np.frombuffer(array, dtype)
        if not isinstance(total, int):
            yield pd.DataFrame({"array": [total.tobytes()]})

    parts = frame.select("array").repartition(16).mapInPandas(add, "array binary")
    total = parts.repartition(1).mapInPandas(add, "array binary").first()
    return np.frombuffer(total[0], dtype) if total else 0
