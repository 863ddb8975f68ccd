"""Smoothed character n-gram models, one per label, stored in sorted hash arrays.

Models are fitted from counts that Spark has added up; who calls them sees to
it that there are not too many.  Scoring looks up all characters of many
strings at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molino.llm.words import mix

BEGIN, END = "\x02", "\x03"
#: Characters never seen with any label share the probability of one in so many.
ALPHABET = 1000


def gram_counts(strings: DataFrame, order: int, by: Sequence[str] = ("label",)) -> DataFrame:
    """``by``, ``gram``, ``n``: each character with up to ``order - 1`` characters before it.

    ``strings`` has ``by``, ``string`` and ``times``.  Strings get a begin
    and an end mark; n-grams shorter than ``order`` start with the former.
    Rare n-grams are returned too, as the discounts depend on how many there are.
    """
    marked = F.concat(F.lit(BEGIN), "string", F.lit(END))

    def gram(end: Column) -> Column:
        begin = F.greatest(F.lit(1), end - order + 1)
        return F.substring(marked, begin, end - begin + 1)

    grams = strings.select(*by, "times", F.explode(F.transform(F.sequence(F.lit(2), F.length(marked)), gram)).alias("gram"))
    return grams.groupBy(*by, "gram").agg(F.sum("times").alias("n"))


def _codes(strings: list[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _extended(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Keys of n-grams that are longer by one character, ``codes``, at the front."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1))


def _keys(grams: pd.Index) -> np.ndarray:
    """Keys of n-grams of equal length."""
    codes = _codes(list(grams)).reshape(len(grams), -1)
    keys = np.zeros(len(grams), np.uint64)
    for column in codes.T[::-1]:
        keys = _extended(keys, column)
    return keys


class _Table:
    """Rows of values by key, found by binary search."""

    def __init__(self, grams: pd.Index, values: np.ndarray) -> None:
        keys = _keys(grams)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the rows of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), self.values
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, self.values[at[known]]


class CharacterModels:
    """Log-probabilities of strings under one interpolated n-gram model per label.

    ``counts`` is the collected result of ``gram_counts``.  With
    ``smoothing="kneser_ney"`` an absolute discount is taken from each count
    and shorter n-grams count the different characters before them.  With
    ``"witten_bell"`` shorter n-grams count occurrences and the weight of a
    context grows with what has followed it.  Contexts seen fewer than
    ``min_context`` times are left to shorter ones, so the order varies.
    """

    def __init__(self, counts: pd.DataFrame, order: int, smoothing: str = "kneser_ney", min_context: int = 1) -> None:
        self.order = order
        self.labels = sorted(counts["label"].unique())
        self.grams: dict[int, _Table] = {}
        self.contexts: dict[int, _Table] = {}
        lengths = counts["gram"].str.len()
        levels: dict[int, pd.DataFrame] = {}
        for n in range(order, 0, -1):
            own = counts[lengths == n].pivot_table(index="gram", columns="label", values="n", aggfunc="sum", fill_value=0)
            own = own.reindex(columns=self.labels, fill_value=0).astype(float)
            if n < order:
                longer = levels[n + 1]
                shorter = (longer > 0).astype(float) if smoothing == "kneser_ney" else longer
                own = own.add(shorter.groupby(longer.index.str[1:]).sum(), fill_value=0)
            levels[n] = own[own.index != BEGIN]
        lower = pd.DataFrame(1 / ALPHABET, index=[""], columns=self.labels)
        for n in range(1, order + 1):
            seen = levels[n]
            context = seen.index.str[:-1]
            total = seen.groupby(context).sum()
            kinds = (seen > 0).groupby(context).sum()
            if n > 1 and min_context > 1:
                enough = total.max(axis=1) >= min_context
                total, kinds = total[enough], kinds[enough]
                seen = seen[context.isin(total.index)]
                context = seen.index.str[:-1]
            if smoothing == "kneser_ney":
                once, twice = (seen == 1).sum(), (seen == 2).sum()
                discount = ((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.9)
                weight = (kinds * discount / total.where(total > 0)).fillna(1.0)
                share = (seen - discount).clip(lower=0)
                base = total
            else:
                base = total + kinds
                weight = (kinds / base.where(base > 0)).fillna(1.0)
                share = seen
            base = base.where(base > 0, 1.0)
            shorter = lower.reindex(seen.index.str[1:] if n > 1 else [""] * len(seen)).to_numpy()
            chance = share.to_numpy() / base.reindex(context).to_numpy() + weight.reindex(context).to_numpy() * shorter
            lower = pd.DataFrame(chance, index=seen.index, columns=self.labels) if n == 1 else pd.concat(
                [pd.DataFrame(chance, index=seen.index, columns=self.labels), self._carried(levels[n], seen, lower)]
            )
            self.grams[n] = _Table(seen.index, np.log(chance))
            if n > 1:
                self.contexts[n - 1] = _Table(weight.index, np.log(weight.to_numpy()))
            else:
                self.unseen = np.log(weight.to_numpy()[0] / ALPHABET).astype(np.float32) if len(weight) else None

    @staticmethod
    def _carried(level: pd.DataFrame, seen: pd.DataFrame, lower: pd.DataFrame) -> pd.DataFrame:
        """Chances of the n-grams whose context was seen too rarely: those of the shorter ones."""
        rare = level.index.difference(seen.index)
        return pd.DataFrame(lower.reindex(rare.str[1:]).to_numpy(), index=rare, columns=lower.columns)

    def score(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each string under each label, and the number of characters it is a sum of."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        total = np.zeros((len(strings), len(self.labels)))
        at = 0
        while at < len(strings):  # some 200,000 characters at a time
            to = max(at + 1, at + int(np.searchsorted(np.cumsum(sizes[at : at + 100_000]), 200_000)))
            total[at:to] = self._score(strings[at:to], sizes[at:to])
            at = to
        return total, sizes - 1

    def _score(self, strings: list[str], sizes: np.ndarray) -> np.ndarray:
        codes = _codes([f"{BEGIN}{s}{END}" for s in strings])
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(codes)) - np.repeat(starts, sizes)
        keys = [np.zeros(len(codes), np.uint64)]
        for n in range(1, self.order + 1):
            keys.append(keys[-1].copy())
            keys[n][n - 1 :] = _extended(keys[n - 1][n - 1 :], codes[: len(codes) - n + 1])
        chance = np.zeros((len(codes), len(self.labels)), np.float32)
        open_ = place > 0
        for n in range(self.order, 0, -1):
            here = np.flatnonzero(open_ & (place >= n - 1))
            known, values = self.grams[n].find(keys[n][here])
            chance[here[known]] += values
            open_[here[known]] = False
            rest = here[~known]
            if n > 1:
                known, values = self.contexts[n - 1].find(keys[n - 1][rest - 1])
                chance[rest[known]] += values
            else:
                chance[rest] += self.unseen
        return np.add.reduceat(chance.astype(float), starts, axis=0)
