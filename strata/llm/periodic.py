"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period q is a stretch in which words q apart are the same, at least
twice q long, that no neighbouring word extends.  Every word of a run stands in
it at least twice.  So words that occur once in a segment split it, the parts are
looked at in the same way, and most prose is gone before any lag is tried.
Segments that stay whole are scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from strata.llm.text import runs as text_runs

SHORTEST_RUN = 12
# Places compared at a time, which bounds the memory of a scan.
PAIRS = 1 << 21


def split_words(text: str) -> list[str]:
    """The words of a text: what stands between spaces and the characters U+0009 to U+000D."""
    for blank in "\t\n\x0b\f\r":
        text = text.replace(blank, " ")
    return list(filter(None, text.split(" ")))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges one after another, and the range that each belongs to."""
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def repetitive_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                        shortest: int = SHORTEST_RUN) -> tuple[np.ndarray, np.ndarray]:
    """Cut segments at every word that occurs once in its segment, until there is none.

    Segments are places ``starts`` to ``ends`` (exclusive) of ``words``, in
    order.  Those that become shorter than ``shortest`` go.
    """
    order = np.argsort(words, kind="stable")
    same = np.flatnonzero(words[order][1:] == words[order][:-1])
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[same + 1]], after[order[same]] = order[same], order[same + 1]
    whole = [np.empty((2, 0), np.int64)]
    while True:
        long = ends - starts >= shortest
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        places, owner = _ranges(starts, ends - starts)
        once = (before[places] < starts[owner]) & (after[places] >= ends[owner])
        cut = np.bincount(owner[once], minlength=len(starts)) > 0
        whole.append(np.stack([starts[~cut], ends[~cut]]))
        # Parts do not overlap, so sorted starts and sorted ends belong together.
        starts, ends = (np.sort(np.concatenate([starts[cut], places[once] + 1])),
                        np.sort(np.concatenate([places[once], ends[cut]])))
    starts, ends = np.concatenate(whole, axis=1)
    return starts, ends


class _Repeats:
    """Tells how far two places of a row of words agree, forwards and backwards.

    Holds a number for every stretch of 1, 2, 4, ... words; equal stretches have
    equal numbers.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self._numbers = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
        while 1 << len(self._numbers) <= longest:
            last, half = self._numbers[-1].astype(np.int64), 1 << (len(self._numbers) - 1)
            pairs = last[:-half] * len(words) + last[half:]
            self._numbers.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a on equal those from b on, for a below b."""
        n = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self._numbers))):
            numbers = self._numbers[level]
            inside = b + n < len(numbers)
            n += (inside & (numbers[(a + n) * inside] == numbers[(b + n) * inside])).astype(np.int64) << level
        return n

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a equal those before b, for a below b."""
        n = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self._numbers))):
            numbers, size = self._numbers[level], 1 << level
            inside = a - n >= size
            n += (inside & (numbers[(a - n - size) * inside] == numbers[(b - n - size) * inside])
                  ).astype(np.int64) << level
        return n


def _scan(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, shortest: int) -> np.ndarray:
    """Places (first, second) where a run may be met, with rows first, second and segment.

    At lag q, a run's words agree with those q further on in q places or more in
    a row.  One of them is a multiple of q away from the segment's start, so no other
    places are looked at.  Around it, at least half of ``shortest`` words agree.
    """
    sizes = ends - starts
    lag, segment = _ranges(np.ones(len(starts), np.int64), sizes // 2)
    counts = (sizes[segment] - 1) // lag
    blocks = np.searchsorted(np.cumsum(counts), np.arange(PAIRS, counts.sum() + PAIRS, PAIRS), "right")
    found = [np.empty((3, 0), np.int64)]
    for begin, end in zip([0, *blocks], [*blocks, len(counts)]):
        nth, at = _ranges(np.zeros(end - begin, np.int64), counts[begin:end])
        q, own = lag[begin:end][at], segment[begin:end][at]
        first = starts[own] + nth * q
        met = np.flatnonzero(words[first] == words[first + q])
        first, q, own = first[met], q[met], own[met]
        agree = np.ones(len(first), np.int64)
        for step in (1, -1):
            still = np.ones(len(first), bool)
            for far in range(1, shortest // 2):
                a = first + step * far
                still &= (a >= starts[own]) & (a + q < ends[own])
                still &= words[a * still] == words[(a + q) * still]
                agree += still
        near = agree >= shortest // 2
        found.append(np.stack([first[near], (first + q)[near], own[near]]))
    return np.concatenate(found, axis=1)


def find_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All periodic runs of ``shortest`` words or more: rows start, end and period, by start, then period.

    ``words`` holds a number for each word of all texts in a row; text i has the
    places ``starts[i]`` to ``ends[i]`` (exclusive).
    """
    starts, ends = repetitive_segments(words, starts, ends, shortest)
    first, second, segment = _scan(words, starts, ends, shortest)
    if not len(first):
        return np.empty((3, 0), np.int64)
    # Only segments with such places go on, each closed by a number of its own.
    kept, segment = np.unique(segment, return_inverse=True)
    sizes = ends[kept] - starts[kept]
    places, owner = _ranges(starts[kept], sizes)
    moved = np.cumsum(sizes + 1) - sizes - 1
    row = np.zeros(int((sizes + 1).sum()), np.int64)
    row[moved + sizes] = -1 - np.arange(len(kept))
    row[places - starts[kept][owner] + moved[owner]] = words[places]
    shift = (moved - starts[kept])[segment]
    repeats = _Repeats(row, int(sizes.max()))
    a, b = first + shift, second + shift
    start, end, period = first - repeats.backwards(a, b), second + repeats.forwards(a, b), second - first
    long = end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # Multiples of a run's period give the same stretch; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start[order], end[order], period[order]])


def collapse(texts: list[str], shortest: int = SHORTEST_RUN) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, and its words without what runs repeat, joined by one space."""
    split = [split_words(text) for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(sizes)
    numbers = pd.factorize(np.array([word for words in split for word in words], object))[0]
    start, end, period = find_runs(numbers.astype(np.int64), ends - sizes, ends, shortest)
    text = np.searchsorted(ends, start, "right")
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for i, words in enumerate(split):
        own = slice(bounds[i], bounds[i + 1])
        runs = list(zip((start[own] - (ends - sizes)[i]).tolist(), (end - start)[own].tolist(), period[own].tolist()))
        if runs:
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, [s + p for s, _, p in runs], 1)
            np.add.at(edges, [s + n for s, n, _ in runs], -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        yield [{"start": s, "length": n, "period": p} for s, n, p in runs], " ".join(words)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shortest: int = SHORTEST_RUN) -> DataFrame:
    """The periodic runs of every whole text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start, then
    period) and ``collapsed``, the words that no run repeats, joined by one space.
    A null or empty text has no runs and collapses to an empty text.  Repeated
    rows each give a row.  ``shortest`` is even and at least 4.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = 0
            for run in text_runs(batch["text"]):
                found = list(collapse(run, shortest))
                yield pd.DataFrame({"doc_id": batch["id"].array[first:first + len(run)],
                                    "runs": [runs for runs, _ in found], "collapsed": [text for _, text in found]})
                first += len(run)

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, "
                                  "collapsed string")
