"""Passages that repeat themselves: the runs of each text, and the text with every run cut down to one period.

A run is a stretch of words in which each word equals the one a period earlier, for at least ``REPEATS`` periods and ``SHORTEST``
words, and which can't be made longer. Every such run covers two whole periods from some multiple of twice its period on. So for
each period only these grid places are tried, and those whose words agree at a few places are measured.

Measuring asks how far the words from two places on agree. Only the suffixes that begin at places of a difference cover are sorted,
a fifth of all. From any two places the same few steps, fewer than 31, lead to two covered ones; those few words are compared one
by one, and the rest is the least of the common prefixes between the two suffixes in sorted order, which a sparse table holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_lots

REPEATS = 4
SHORTEST = 6
LOT = 1 << 22  # bytes of text searched together

SPAN = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # their differences give every number modulo SPAN

_AHEAD = np.zeros(SPAN, int)  # for places d apart, the covered residue of the first that leaves the second covered too
_AHEAD[(COVER[:, None] - COVER) % SPAN] = COVER[None, :]
_ORDER = np.zeros(SPAN, int)
_ORDER[COVER] = np.arange(len(COVER))


class CommonPrefixes:
    """How many words agree from any two places of a sequence on.

    The sequence must hold numbers from 0 on, but for negative ones that occur once each. The last number must be such a one.
    """

    def __init__(self, words: np.ndarray):
        blocks = len(words) // SPAN + 1
        padding = words.min() - 1 - np.arange((blocks + 1) * SPAN - len(words))
        self.windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([words, padding]).astype(np.int32), SPAN)
        places = (np.arange(blocks)[:, None] * SPAN + COVER).ravel()
        first = np.ascontiguousarray(self.windows[places]).view(f"V{4 * SPAN}").ravel()
        levels = [np.unique(first, return_inverse=True)[1]]  # ranks by the first SPAN words, then twice as many, and so on
        while levels[-1].max() < len(places) - 1:
            step = len(COVER) << len(levels) - 1
            later = np.zeros(len(places), np.int64)
            later[:-step] = levels[-1][step:] + 1
            levels.append(np.unique(levels[-1] * (len(places) + 1) + later, return_inverse=True)[1])
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = levels[k][a] == levels[k][b]
            for x in (a, b):
                x[same] += len(COVER) << k
            common[same] += SPAN << k
        common += self._compare(places[a], places[b])
        self.least = [common]  # level k: the least of 2**k neighbours
        while 2 << len(self.least) - 1 <= len(common):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from ``a`` and ``b`` on, up to SPAN."""
        found = np.empty(len(a), np.int64)
        for at in range(0, len(a), 1 << 16):
            lot = slice(at, at + (1 << 16))
            other = self.windows[a[lot]] != self.windows[b[lot]]
            found[lot] = np.where(other.any(1), other.argmax(1), SPAN)
        return found

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from places ``a`` and ``b`` on, which must differ."""
        found = self._compare(a, b)
        steps = (_AHEAD[(b - a) % SPAN] - a) % SPAN
        far = np.flatnonzero(found >= steps)
        a, b, steps = a[far], b[far], steps[far]
        ranks = [self.rank[(x + steps) // SPAN * len(COVER) + _ORDER[(x + steps) % SPAN]] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            found[far[at]] = steps[at] + np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found


def _seeds(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid places and periods from which two periods may agree; periods ascend."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in range(1, longest + 1):
        at = 2 * p * np.flatnonzero(words[:len(words) - 2 * p + 1:2 * p] == words[p:len(words) - p + 1:2 * p])
        for step in (p - 1, p // 2):
            if len(at):
                at = at[words[at + step] == words[at + step + p]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), p))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs with periods up to ``longest``, by start and period.

    ``words`` holds the numbered words of texts, each text closed by a negative number of its own.
    """
    place, period = _seeds(words, longest)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    # Only texts with such places are searched further.
    text = np.cumsum(words < 0) - (words < 0)
    kept = np.isin(text, text[place])
    origin, place = np.flatnonzero(kept), (np.cumsum(kept) - 1)[place]
    common = CommonPrefixes(words[kept])
    length = common.lengths(place, place + period)
    whole = length >= period
    place, period, end = place[whole], period[whole], (place + period + length)[whole]
    # A run is met at several places; the first of them is less than two periods behind its start.
    first = np.unique(period * (len(origin) + 1) + end, return_index=True)[1]
    place, period, end = place[first], period[first], end[first]
    low, start = np.maximum(place - 2 * period + 1, 0), place.copy()
    while (open_ := np.flatnonzero(low < start)).size:
        middle = (low[open_] + start[open_]) // 2
        reaches = middle + common.lengths(middle, middle + period[open_]) >= place[open_]
        start[open_[reaches]] = middle[reaches]
        low[open_[~reaches]] = middle[~reaches] + 1
    length = end - start
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    # The same stretch also has the multiples of its period; the smallest comes first.
    first = np.unique(start * (len(origin) + 1) + length, return_index=True)[1]
    runs = np.stack([origin[start[first]], length[first], period[first]], 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and the text without their repeats."""
    words = [text.split() for text in texts]
    sizes = np.array(list(map(len, words)))
    numbers = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
    ends = np.cumsum(sizes)
    runs = find_runs(np.insert(numbers.astype(np.int64), ends, -1 - np.arange(len(texts))), int(sizes.max()) // REPEATS)
    begins = ends - sizes + np.arange(len(texts))
    cuts = np.searchsorted(runs[:, 0], [*begins, begins[-1] + sizes[-1] + 1])
    found, collapsed = [], []
    for text, begin, low, high in zip(words, begins, cuts[:-1], cuts[1:], strict=True):
        own = runs[low:high] - [begin, 0, 0]
        if len(own):
            kept = np.ones(len(text), bool)
            for start, length, period in own.tolist():
                kept[start + period:start + length] = False
            text = compress(text, kept.tolist())
        found.append(own)
        collapsed.append(b" ".join(text))
    return found, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs``.

    ``runs`` lists (start, length, period) in words from 0 on, by start and period. ``collapsed`` holds the text's words, parted by
    single spaces, without those that any run contains after its first period. Words are parted by ASCII white space, and case
    counts. Null texts and those without words have no runs and an empty ``collapsed``. Repeated rows each give a row; an empty
    table gives none; other columns are ignored. A text is searched whole, so a task's memory grows with its longest text.
    """
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (lot for b in batches for lot in text_lots(b, LOT)):
            runs, collapsed = _search([(text or "").encode() for text in batch["text"].to_pylist()])
            rows = np.concatenate(runs)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=list(kind)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one that repeats most often, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the run's length in thousandths of its period. Of equally repetitive runs the earliest counts. Without
    runs, ``start``, ``length``, ``period`` and ``exponent_milli`` are null. Odd rows are treated as by ``periodic_runs``.
    """
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda x, y: F.when(
        y["length"] * x["period"] > x["length"] * y["period"], y).otherwise(x))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
