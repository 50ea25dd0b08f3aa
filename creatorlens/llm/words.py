"""Words, word shingles and sets of keys as numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes of words that a worker remembers.
REMEMBERED_WORDS = 500_000

_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of a-z, 0-9 and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_SPACED).split()


def between_spaces(text: str | None) -> bytes:
    """The text of ``plain_words``: A-Z in lower case, and spaces for all that isn't part of a word and at both ends."""
    return b" " + (text or "").encode("utf-8").translate(_SPACED) + b" "


class WordHashes(dict):
    """Maps a word to the eight bytes of its hash.

    Broadcast an empty one: then each Python worker has one copy, which remembers words from task to task.
    """

    def __missing__(self, word: bytes) -> bytes:
        digest = xxhash.xxh3_64_digest(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = digest
        return digest

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u8")


def shingle_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for every run of ``k`` words, from the words' hashes; fewer words give none."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n] + np.uint64(k)
    for j in range(1, k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


class KeySet:
    """A fixed-size bitmap of 64-bit keys: it holds every key added, and a few others.

    Its size doesn't depend on the number of keys, so it may be broadcast. With many keys it lets more
    others through; what uses it must therefore compare the keys themselves afterwards.
    """

    def __init__(self, df: DataFrame, key: str, bits: int = 24):
        slot = F.shiftrightunsigned(F.col(key), 64 - bits)
        rows = (
            df.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << (bits - 6), dtype=np.int64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        self._shift = np.uint64(64 - bits)
        self._bytes = df.sparkSession.sparkContext.broadcast(words.tobytes())

    def test(self) -> Callable[[np.ndarray], np.ndarray]:
        """For use in a task: a function that says which of some keys (unsigned) may be in the set."""
        bitmap, shift = np.frombuffer(self._bytes.value, dtype=np.uint8), self._shift

        def among(keys: np.ndarray) -> np.ndarray:
            slots = keys >> shift
            return (bitmap[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

        return among


class KeyValues:
    """A fixed-size table of numbers by 64-bit key, which may be broadcast.

    Where keys compete for a slot, the one of most ``weight`` stays; the others are unknown.
    """

    def __init__(self, df: DataFrame, key: str, value: str, weight: str, bits: int = 20):
        slot = F.shiftrightunsigned(F.col(key), 64 - bits)
        rows = df.groupBy(slot.alias("slot")).agg(F.max(F.struct(weight, F.col(key).alias("key"), F.col(value).alias("value"))).alias("one"))
        rows = rows.select("slot", "one.key", "one.value").toArrow()
        table = np.zeros(1 << bits, dtype=[("key", np.int64), ("value", np.float32)])
        table["value"] = np.nan
        at = rows["slot"].to_numpy()
        table["key"][at], table["value"][at] = rows["key"].to_numpy(), rows["value"].to_numpy()
        self._shift = np.uint64(64 - bits)
        self._bytes = df.sparkSession.sparkContext.broadcast((table["key"].tobytes(), table["value"].tobytes()))

    def look_up(self) -> Callable[[np.ndarray], np.ndarray]:
        """For use in a task: a function that gives the numbers of some keys (signed), NaN for unknown ones."""
        keys, values = (np.frombuffer(part, dtype=kind) for part, kind in zip(self._bytes.value, (np.int64, np.float32), strict=True))
        shift = self._shift

        def of(wanted: np.ndarray) -> np.ndarray:
            at = (wanted.view(np.uint64) >> shift).astype(np.int64)
            return np.where(keys[at] == wanted, values[at], np.nan)

        return of
