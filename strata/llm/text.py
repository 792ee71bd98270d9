"""Numpy views of batches of texts, shared by the operators that read characters."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import TypeVar

import numpy as np

Kept = TypeVar("Kept")

# Texts are looked at in runs of about this many characters, which bounds the
# memory of a task: the arrays of one run take some 50 bytes a character.
RUN_CHARS = 1 << 19

POWERS = 1 << 12

# Stands after every text of a run; no text can hold it.
END = 0x110000


def runs(texts: Sequence, max_chars: int = RUN_CHARS) -> Iterator[list[str]]:
    """Whole texts, in order, in runs of about ``max_chars``; null reads as empty."""
    run, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > max_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def code_points(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts with END after each, and where those ENDs stand."""
    joined = "\0".join(run) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ends = np.cumsum(np.array([len(text) + 1 for text in run], np.int64)) - 1
    codes[ends] = END
    return codes, ends


def table_of(value: Callable[[str], int]) -> np.ndarray:
    """``value`` of every character as a lookup array of bytes, with END as 0."""
    table = np.zeros(END + 1, np.uint8)
    table[:sys.maxunicode + 1] = [value(chr(c)) for c in range(sys.maxunicode + 1)]
    return table


@cache
def white_space() -> np.ndarray:
    """1 for white space and END, 0 for characters of words."""
    table = table_of(str.isspace)
    table[END] = 1
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that every bit of the result depends on all bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word between white space, and where the word begins.

    The hash is a polynomial over the word's characters, by their place in the word.
    Places count anew after POWERS characters, which only words longer than that notice.
    """
    places = np.flatnonzero(white_space()[codes] == 0)
    begins = np.flatnonzero(np.append(True, np.diff(places) != 1)[:len(places)])
    first = places[begins]
    if not len(first):
        return np.zeros(0, np.uint64), first
    within = places - np.repeat(first, np.diff(np.append(begins, len(places))))
    letters = (codes[places].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    letters ^= letters >> np.uint64(29)
    letters *= _powers()[within % POWERS]
    return mixed(np.add.reduceat(letters, begins)), first


@cache
def _powers() -> np.ndarray:
    steps = np.full(POWERS, 0xD1342543DE82EF95, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_KEPT: dict[tuple, object] = {}


def kept(key: tuple, load: Callable[[], Kept]) -> Kept:
    """What ``load`` gave for ``key``, as long as this Python worker asks for nothing else.

    Workers live on from task to task and from one operator to the next.  Tables and
    caches of the operator before would only take up memory.
    """
    if key not in _KEPT:
        forget()
        _KEPT[key] = load()
    return _KEPT[key]


def forget() -> None:
    """Free what other operators left in this Python worker."""
    _KEPT.clear()

