"""Language identification by character language models.

For each language, an interpolated Kneser-Ney model of three characters is
counted over all training texts.  Characters are folded to 6-bit symbols, so an
n-gram is a number of 18 bits at most and a language never has more than 2**18
of them, however large the corpus is.  A text gets the language whose model
needs the fewest bits a character, unless it needs more than text of a foreign
language would: then it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import code_points, forget, runs, table_of

BITS = 6
SYMBOLS = 1 << BITS
GRAMS = SYMBOLS ** 3
DISCOUNT = 0.75
UNKNOWN = "und"
# Counts of so many languages are held in a task before it hands them on.
HELD_LANGUAGES = 64
# Short texts scatter: so many standard errors beyond the limit are still taken.
SLACK = 4.0


@cache
def _symbols() -> np.ndarray:
    """0 for anything but letters, 1 to 26 for a to z, 27 to 63 for all other letters."""
    def symbol(char: str) -> int:
        if not char.isalpha():
            return 0
        low = char.lower()[0]
        return ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) % (SYMBOLS - 27)
    return table_of(symbol)


def grams(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-symbol numbers of a run of texts and the text of each.

    Grams end at letters or at the first symbol after a word, so that long rows
    of blanks, digits or signs do not count.
    """
    codes, ends = code_points(run)
    symbols = _symbols()[codes].astype(np.int32)
    before = np.concatenate([[0], symbols[:-1]])
    first = np.concatenate([[0], before[:-1]])
    first[before == 0] = 0
    taken = np.flatnonzero((symbols > 0) | (before > 0))
    codes = (first * SYMBOLS + before) * SYMBOLS + symbols
    return codes[taken], np.searchsorted(ends, taken)


def count_grams(texts: DataFrame, text: Column, language: Column) -> DataFrame:
    """``language``, ``gram`` and ``n`` over whole texts; null texts or languages do not count."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}

        def release() -> Iterator[pd.DataFrame]:
            for name, n in held.items():
                seen = np.flatnonzero(n)
                yield pd.DataFrame({"language": name, "gram": seen, "n": n[seen]})
            held.clear()

        for batch in batches:
            for name, part in batch.groupby("language")["text"]:
                if len(held) >= HELD_LANGUAGES:
                    yield from release()
                total = held.setdefault(name, np.zeros(GRAMS, np.int64))
                for run in runs(part):
                    total += np.bincount(grams(run)[0], minlength=GRAMS)
        yield from release()

    rows = texts.select(language.alias("language"), text.alias("text")).dropna()
    return (rows.mapInPandas(count, "language string, gram int, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


def _shares(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Discounted shares of each context's counts, and the weight left for ``lower``."""
    rows = counts.reshape(-1, SYMBOLS)
    total = rows.sum(axis=1)
    left = np.where(total > 0, DISCOUNT * (rows > 0).sum(axis=1) / np.maximum(total, 1), 1.0)
    shares = np.maximum(rows - DISCOUNT, 0) / np.maximum(total, 1)[:, None]
    # A context's shorter form is its last part, so shorter rows repeat in order.
    lower = np.tile(lower.reshape(-1, SYMBOLS), (-(-len(rows) // (lower.size // SYMBOLS)), 1))
    return (shares + left[:, None] * lower).reshape(-1), left


@dataclass
class LanguageModels:
    """Models of all languages side by side: one column of bits for each.

    ``seen[k]`` holds the sorted numbers of the (k + 1)-grams seen in any
    language, ``bits[k]`` what each costs, ``backoff[k]`` the sorted contexts and
    what it costs to leave one for the next shorter.
    """
    languages: list[str]
    seen: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    limit: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """Build the models from the rows of ``count_grams``."""
        languages = sorted(counts["language"].unique())
        if not languages:
            return cls([], [], [], [], [], np.zeros(0), np.zeros(0))
        tables = np.zeros((len(languages), GRAMS))
        tables[[languages.index(x) for x in counts["language"]], counts["gram"]] = counts["n"]
        costs, leaves, kept = ([], [], []), ([], []), [np.zeros(SYMBOLS ** k, bool) for k in (1, 2, 3)]
        for table in tables:
            # Shorter grams count the different symbols that stand before them.
            two = (table.reshape(SYMBOLS, -1) > 0).sum(axis=0)
            one = (two.reshape(SYMBOLS, -1) > 0).sum(axis=0)
            p1, _ = _shares(one, np.full(SYMBOLS, 1 / SYMBOLS))
            p2, left2 = _shares(two, p1)
            p3, left3 = _shares(table, p2)
            for k, p in enumerate((p1, p2, p3)):
                costs[k].append(-np.log2(p))
            for k, left in enumerate((left2, left3)):
                leaves[k].append(-np.log2(left))
            for k, n in enumerate((one, two, table)):
                kept[k] |= n > 0
        kept[0][:] = True
        seen = [np.flatnonzero(k).astype(np.int32) for k in kept]
        bits = [np.stack(c, axis=1)[s].astype(np.float32) for c, s in zip(costs, seen)]
        inner = [np.flatnonzero((np.stack(x, axis=1) != 0).any(axis=1)).astype(np.int32) for x in leaves]
        backoff = [np.stack(x, axis=1)[s].astype(np.float32) for x, s in zip(leaves, inner)]

        # What text of language a costs in the model of b, on average.
        each = np.stack(costs[2], axis=1)
        weight = tables / np.maximum(tables.sum(axis=1, keepdims=True), 1)
        cross = weight @ each
        own = np.diag(cross)
        spread = np.sqrt(np.maximum((weight * (each.T ** 2)).sum(axis=1) - own ** 2, 0))
        foreign = np.where(np.eye(len(languages), dtype=bool), np.inf, cross).min(axis=0, initial=np.inf)
        limit = np.where(np.isfinite(foreign), np.maximum(foreign, own), np.log2(SYMBOLS))
        return cls(languages, seen, bits, inner, backoff, limit, spread)

    def _cost(self, codes: np.ndarray, k: int = 2) -> np.ndarray:
        """Bits of each gram in each language; unseen ones fall back to shorter grams."""
        at = np.minimum(np.searchsorted(self.seen[k], codes), len(self.seen[k]) - 1)
        out = self.bits[k][at]
        if k and (missing := np.flatnonzero(self.seen[k][at] != codes)).size:
            rest, contexts = codes[missing], self.contexts[k - 1]
            out[missing] = self._cost(rest % SYMBOLS ** k, k - 1)
            if len(contexts):
                at = np.minimum(np.searchsorted(contexts, rest // SYMBOLS), len(contexts) - 1)
                out[missing] += self.backoff[k - 1][at] * (contexts[at] == rest // SYMBOLS)[:, None]
        return out

    def predict(self, run: list[str]) -> pd.DataFrame:
        """``language``, ``score`` and ``rejected`` for each text of a run."""
        codes, text = grams(run)
        n = np.bincount(text, minlength=len(run))
        if not self.languages or not len(codes):
            return pd.DataFrame({"language": [UNKNOWN] * len(run), "score": 0.0, "rejected": True})
        costs = self._cost(codes)
        sums = np.stack([np.bincount(text, c, len(run)) for c in costs.T], axis=1)
        mean = sums / np.maximum(n, 1)[:, None]
        best = mean.argmin(axis=1)
        rows = np.arange(len(run))
        # The share of the best language if costs of up to 50 characters are taken as evidence.
        evidence = np.exp2((mean[rows, best][:, None] - mean) * np.minimum(n, 50)[:, None])
        over = mean[rows, best] - self.limit[best] - SLACK * self.spread[best] / np.sqrt(np.maximum(n, 1))
        known = n > 0
        return pd.DataFrame({
            "language": np.where(known, np.array(self.languages, object)[best], UNKNOWN),
            "score": np.where(known, 1 / evidence.sum(axis=1), 0.0),
            "rejected": ~known | (over > 0)})


def train(docs: DataFrame, text: Column, language: Column) -> LanguageModels:
    """Count and fit the models of every language in ``docs``.

    The driver gets one row for each language and gram: at most 2**18 a
    language, however many texts there are.
    """
    return LanguageModels.fit(count_grams(docs, text, language).toPandas())


def identify(docs: DataFrame, models: LanguageModels, text: Column) -> Column:
    """A column (language, score, rejected) for each whole text.

    A text that is null or has no letter is ``und``, scores 0 and is rejected.
    Ties go to the language that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("language string, score double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in texts:
            parts = [shared.value.predict(run) for run in runs(batch)]
            yield pd.concat(parts, ignore_index=True) if parts else shared.value.predict([])

    return predict.asNondeterministic()(text)
