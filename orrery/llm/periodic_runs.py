"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period q holds equal words q apart and cannot be extended. At its end
stand two equal neighbouring stretches of q words that do not match further: a
branching square. A suffix array of the words brings them together. The two
suffixes that start with them agree in exactly q words, so they part at an
interval of the array whose common prefix has q words. For each such interval,
the suffixes of its smaller side are looked at, and the inverse of the array
tells at once whether the suffix q words before or after is there as well.
Looking only at smaller sides keeps this at n log n steps. Squares found are
turned back word by word to the start of their run, and squares of the same run
are merged.

Many texts share one array; their words are numbered apart, so that no match
crosses from one to another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are searched together up to about this many words; a longer text is searched alone.
BLOCK_WORDS = 250_000
_RESULT = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each, and how many symbols each shares with the one before it.

    Suffixes are sorted by their first symbol, then by 2, 4, 8 and so on, where
    each round only looks at those that are not told apart yet. The last symbol
    of each text must occur once.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    sorted_symbols = symbols[order]
    head = np.r_[True, sorted_symbols[1:] != sorted_symbols[:-1]]
    place = np.empty(n, np.int64)
    place[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rounds, width = [place.astype(np.int32)], 1
    while True:
        open_ = np.flatnonzero(~(head & np.r_[head[1:], True]))
        if not len(open_):
            break
        suffix = order[open_]
        key = place[suffix] * n + place[suffix + width]
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[open_] = suffix
        head[open_[1:]] |= key[1:] != key[:-1]
        place[suffix] = np.maximum.accumulate(np.where(head[open_], open_, 0))
        rounds.append(place.astype(np.int32))
        width *= 2
    shared = np.zeros(n, np.int64)
    at = np.flatnonzero(rounds[0][order[1:]] == rounds[0][order[:-1]]) + 1
    a, b, length = order[at - 1], order[at], np.zeros(len(at), np.int64)
    for r in range(len(rounds) - 1, -1, -1):
        length += (rounds[r][a + length] == rounds[r][b + length]).astype(np.int64) << r
    shared[at] = length
    return order, place, shared


def _intervals(shared: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(begin, cut, end, depth) of intervals with at least ``least`` suffixes that share ``depth`` symbols, cut in two where no more are shared."""
    values, n = shared.tolist(), len(shared)
    begin, end, open_ = [0] * n, [n] * n, [0]
    # Only places beside a positive value matter; a zero ends all intervals.
    beside = (shared > 0) | np.r_[shared[1:] > 0, False] | np.r_[False, shared[:-1] > 0]
    for k in np.flatnonzero(beside).tolist():
        depth = values[k]
        while values[open_[-1]] > depth:
            end[open_.pop()] = k
        begin[k] = open_[-1]
        open_.append(k)
    cut = np.flatnonzero(shared)
    begin, end = np.array(begin)[cut], np.array(end)[cut]
    large = end - begin >= least
    return begin[large], cut[large], end[large], shared[cut[large]]


def _squares(symbols: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of branching squares at the ends of stretches of at least ``times`` periods."""
    order, place, shared = _suffixes(symbols)
    begin, cut, end, depth = _intervals(shared, times)
    left = cut - begin <= end - cut
    # The smaller side of each interval, and the other one.
    first, last = np.where(left, begin, cut), np.where(left, cut, end)
    other_first, other_last = np.where(left, cut, begin), np.where(left, end, cut)
    n = last - first
    at = np.repeat(np.arange(len(n)), n)
    suffix = order[np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + first[at]]
    period = depth[at]

    def holds(start: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        found = place[np.clip(start, 0, len(place) - 1)]
        return (start >= 0) & (low[at] <= found) & (found < high[at])

    # The square starts in the smaller side and its second half lies in the other one, or the reverse.
    starts = holds(suffix + period, other_first, other_last)
    ends = holds(suffix - period, other_first, other_last)
    for k in range(1, times - 1):
        starts &= holds(suffix - k * period, first, last)
        ends &= holds(suffix - (k + 1) * period, other_first, other_last)
    return np.r_[suffix[starts], suffix[ends] - period[ends]], np.r_[period[starts], period[ends]]


def _run_start(symbols: np.ndarray, start: int, period: int) -> int:
    """Where equal symbols ``period`` apart begin, going back from a square."""
    reach = 64
    while start > 0:
        low = max(start - reach, 0)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, reach = low, 2 * reach
    return start


def runs_of(symbols: np.ndarray, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least`` symbols and ``times`` periods, by start and period.

    The last symbol of each text must occur once.
    """
    starts, periods = _squares(symbols, times)
    found, end, reached = [], -1, 0
    for e, period in sorted(zip((starts + 2 * periods).tolist(), periods.tolist())):
        if e != end:
            end, reached = e, e
        # A longer square within a run of the same end only repeats that run's period.
        if 2 * period <= end - reached:
            continue
        start = _run_start(symbols, end - 2 * period, period)
        reached = min(reached, start)
        if end - start >= max(least, times * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _search(texts: list[list[bytes]], least: int, times: int) -> Iterator[tuple[list[dict[str, int]], bytes]]:
    """Runs of each text, and its words without repetitions."""
    number = defaultdict(count(1).__next__)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    symbols = np.zeros(sizes.sum(), np.int64)
    for begin, words in zip(begins.tolist(), texts):
        symbols[begin : begin + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    symbols += np.repeat(np.arange(len(texts)), sizes) * (len(number) + 1)
    runs = runs_of(symbols, least, times)
    covered = np.zeros(len(symbols) + 1, np.int64)
    own = [[] for _ in texts]
    for (start, length, period), text in zip(runs, np.searchsorted(begins, [r[0] for r in runs], "right") - 1):
        own[text].append({"start": start - int(begins[text]), "length": length, "period": period})
        covered[start + period] += 1
        covered[start + length] -= 1
    kept = np.cumsum(covered) == 0
    for begin, words, found in zip(begins.tolist(), texts, own):
        if found:
            words = [w for w, stays in zip(words, kept[begin : begin + len(words)].tolist()) if stays]
        yield found, b" ".join(words)


def find_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``, which needs doc_id and text.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` lists start, length and smallest period of every run of at least
    ``least`` words and ``times`` periods, by start and period. ``collapsed`` is
    the text without repetitions: of each run only the first period stays, and
    single spaces part the words. Null and empty texts have no words. Rows stay
    one for one, repeated and null ids too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, collapsed = zip(*_search(texts, least, times))
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
            return pa.record_batch(columns, names=["doc_id", "n_words", "runs", "collapsed"])

        for batch in batches:
            ids, texts, n = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())
                n += len(texts[-1])
                if n >= BLOCK_WORDS:
                    yield search(ids, texts)
                    ids, texts, n = [], [], 0
            if texts:
                yield search(ids, texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _RESULT)
