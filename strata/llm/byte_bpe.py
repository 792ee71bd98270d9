"""Byte-level BPE encoding and decoding.

Texts are cut into the pieces of the usual byte-level split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

without a regular expression.  Every character becomes a symbol (letter,
number, white space, ...), and every symbol is a function from the state before
it to the state after it.  Composing such functions is associative, so a scan
over blocks finds the state everywhere in a run of texts at once, and with it
the characters that begin a piece.  Pieces are merged once and cached.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from strata.llm.text import END, code_points, kept, runs

# Symbols. The last white space before other text stands apart: a plain blank
# joins the piece after it, any other character is a piece of its own.
OTHER, LETTER, NUMBER, WHITE, BLANK, LONE, SHORT, LONG, STOP = range(9)
# States: what kind of piece is open. TAIL_n: n letters of a contraction are to come.
FRESH, IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_WHITE, AFTER_BLANK, TAIL_1, TAIL_2 = range(8)

# Letters after the apostrophe of a contraction.
SHORT_TAILS = "stmd"
LONG_TAILS = ("re", "ve", "ll")

CACHED_PIECES = 100_000


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether the symbol begins a piece."""
    if symbol == LETTER and state in (TAIL_1, TAIL_2):
        return (TAIL_1 if state == TAIL_2 else FRESH), False
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER, False
        return (TAIL_1 if symbol == SHORT else TAIL_2), True
    kind = {OTHER: IN_OTHER, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, WHITE: IN_WHITE}.get(symbol)
    if kind is None:
        return (AFTER_BLANK if symbol == BLANK else FRESH), True
    return kind, not (state == kind or (state == AFTER_BLANK and kind != IN_WHITE))


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function that a row of symbols can be, numbered.

    Returns each symbol's function, the composition table, the functions'
    values by state, and whether a symbol begins a piece, by state.
    """
    states, symbols = range(8), range(9)
    known = list(dict.fromkeys(tuple(_step(s, a)[0] for s in states) for a in symbols))
    own = [known.index(tuple(_step(s, a)[0] for s in states)) for a in symbols]
    steps = known[:]
    for f in known:
        for g in steps:
            if (h := tuple(g[s] for s in f)) not in known:
                known.append(h)
    index = {f: i for i, f in enumerate(known)}
    compose = [[index[tuple(g[s] for s in f)] for g in known] for f in known]
    begins = [[_step(s, a)[1] for a in symbols] for s in states]
    return (np.array(own, np.uint8), np.array(compose, np.uint8), np.array(known, np.uint8),
            np.array(begins))


def _scan(functions: np.ndarray, block: int = 64) -> np.ndarray:
    """Running compositions of numbered functions, first to last."""
    compose = _automaton()[1]
    if len(functions) <= block:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    flat, size = compose.ravel(), np.uint16(len(compose))
    rows = -(-len(functions) // block)
    # One column for each block, so that a step serves all blocks at once.
    padded = np.resize(functions, rows * block).reshape(rows, block).T.copy()
    for i in range(1, block):
        padded[i] = flat[padded[i - 1] * size + padded[i]]
    before = _scan(padded[-1, :-1]) * size
    for i in range(block):
        padded[i, 1:] = flat[before + padded[i, 1:]]
    return padded.T.reshape(-1)[:len(functions)]


@cache
def _symbols() -> np.ndarray:
    """The symbol of every character, by the library's own character classes."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, END)]))
    table = np.full(END + 1, OTHER, np.uint8)
    for symbol, pattern in ((WHITE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        # Only what the pattern matches is encoded, here byte by byte.
        found = tiktoken.Encoding(pattern, pat_str=pattern, special_tokens={},
                                  mergeable_ranks={bytes([b]): b for b in range(256)}).encode_ordinary(characters)
        table[[ord(c) for c in bytes(found).decode()]] = symbol
    table[END] = STOP
    return table


def piece_bounds(codes: np.ndarray) -> np.ndarray:
    """Where pieces begin in a run of texts; each END counts as a piece."""
    codes = np.append(codes, [END, END])
    symbols = _symbols()[codes]
    following = np.append(symbols[1:], STOP)
    last_white = np.flatnonzero((symbols == WHITE) & (following != WHITE) & (following != STOP))
    symbols[last_white] = np.where(codes[last_white] == ord(" "), BLANK, LONE)
    quotes = np.flatnonzero(codes == ord("'"))
    one, two = codes[quotes + 1], codes[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in SHORT_TAILS])]] = SHORT
    for a, b in LONG_TAILS:
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
    own, _, values, begins = _automaton()
    after = values[:, FRESH].take(_scan(own.take(symbols)))
    before = np.append(np.uint8(FRESH), after[:-1])
    return np.flatnonzero(begins.ravel()[before * np.uint8(begins.shape[1]) + symbols][:-2])


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Parse a rank file: a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class ByteBPE:
    """Encodes texts by a table of ranks and decodes the ids."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        self._rank_file = rank_file
        self._cache: dict[str, bytes] = {}
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(t) for t in tokens], np.int64)
        self._first = np.cumsum(self._sizes) - self._sizes

    @cached_property
    def _merge(self) -> Callable[[str], list[int]]:
        # The pattern takes a whole piece: only the pair merging is used.  Decoding never loads it.
        return tiktoken.Encoding("piece", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(self._rank_file),
                                 special_tokens={}).encode_ordinary

    def _ids(self, piece: str) -> bytes:
        found = self._cache.get(piece)
        if found is None:
            found = np.array(self._merge(piece), "<u4").tobytes()
            if len(self._cache) >= CACHED_PIECES:
                self._cache.clear()
            if len(piece) <= 64:
                self._cache[piece] = found
        return found

    def encode(self, texts: pd.Series) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for run in runs(texts):
            codes, ends = code_points(run)
            bounds = piece_bounds(codes)
            stops = np.searchsorted(bounds, ends).tolist()
            places = bounds.tolist()
            joined = "\0".join(run) + "\0"
            cached = self._cache.get
            first = 0
            for stop in stops:
                pieces = [joined[a:b] for a, b in zip(places[first:stop], places[first + 1:stop + 1])]
                found = list(map(cached, pieces))
                if None in found:
                    found = [ids or self._ids(piece) for ids, piece in zip(found, pieces)]
                yield b"".join(found)
                first = stop + 1

    def offsets(self, ids: bytes) -> bytes:
        """The byte of the text at which each token begins, in the form of the ids."""
        sizes = self._sizes[np.frombuffer(ids, "<u4")]
        return (np.cumsum(sizes) - sizes).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of all tokens, each put where its offset says."""
        tokens, at = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        sizes = self._sizes[tokens]
        shift = np.repeat(self._first[tokens] - at, sizes)
        return self._bytes[shift + np.arange(len(shift))].tobytes()


def _loaded(rank_file: bytes) -> ByteBPE:
    """One coder for each Python worker, which keeps its cache from task to task."""
    return kept(("bytes", hash(rank_file)), lambda: ByteBPE(rank_file))


def encode_texts(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every whole text.

    ``rank_file`` is the content of a .tiktoken file.  Returns one row for each
    input row: the id column, ``ids`` (little-endian unsigned 32-bit integers)
    and ``offsets`` (the byte of the UTF-8 text at which each token begins, in
    the same form).  A null text counts as empty and has no ids.  Other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _loaded(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                ids = list(coder.encode(part["text"]))
                yield pd.DataFrame({"id": part["id"].array, "ids": ids,
                                    "offsets": [coder.offsets(x) for x in ids]})

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(encode, f"id {kind}, ids binary, offsets binary")
            .withColumnRenamed("id", id_column))


def decode_ids(encoded: DataFrame, rank_file: bytes, id_column: str = "doc_id") -> DataFrame:
    """Decode the rows of ``encode_texts``: adds ``decoded``, the UTF-8 bytes of each text."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _loaded(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                yield pd.DataFrame({
                    "id": part["id"].array, "ids": part["ids"].array,
                    "decoded": [coder.decode(*x) for x in zip(part["ids"], part["offsets"])]})

    rows = encoded.select(encoded[id_column].alias("id"), "ids", "offsets")
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(decode, f"id {kind}, ids binary, decoded binary")
            .withColumnRenamed("id", id_column))
