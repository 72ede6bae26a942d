"""Encoding texts piece by piece with a bounded memory of pieces seen before.

Tokenizers split a text into words and encode each on its own, so a worker
needs to encode every distinct word once only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

# Letters, digits and spaces up to U+024F, as the classes \p{L}, \p{N} and \s
# have them.  The standard library's matcher knows no such classes but is much
# faster, so it serves texts that stay below that code point.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
DIGITS = "0-9²³¹¼-¾"
SPACES = "\t-\r \x85\xa0"

REMEMBERED = 300_000
CHARS_AT_ONCE = 2_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PieceEncoder:
    """Encodes pieces through ``encode_new`` and remembers up to ``remembered`` of them, some 160 bytes each."""

    def __init__(
        self, encode_new: Callable[[list[str]], Iterable[Sequence[int]]], dtype: type, remembered: int = REMEMBERED
    ) -> None:
        self.encode_new, self.dtype, self.remembered = encode_new, dtype, remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """Ids of each text, given as its list of pieces."""
        wanted = set().union(*texts)
        new = list(wanted.difference(self.known))
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = list(wanted)
        for word, ids in zip(new, self.encode_new(new), strict=True):
            self.known[word] = np.asarray(ids, dtype=self.dtype).tobytes()
        for pieces in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype=self.dtype)


def batches_of(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in order, a few million characters at a time; missing ones are empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= CHARS_AT_ONCE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
