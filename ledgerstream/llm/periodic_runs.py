"""Runs of a text: stretches of words that repeat with a period, at least twice.

Short periods are looked for one by one, by comparing the words with themselves some
places on.  For longer ones, each scale looks at groups of words whose hash is the least in
a window around them.  Inside a run the same windows come again one period later, and so do
their least groups: two equal ones seed a comparison at their distance, which finds the
run's exact ends.  Groups that are themselves repetitive would be equal everywhere, so they
are passed over; a run made of nothing else lies where two shorter runs meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import text_slices, utf8_texts

MIN_LENGTH = 12  # words in a run
SHORT_PERIODS = 64  # periods below this are looked for one by one; a power of two

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _stretches(ids: np.ndarray, lag: int, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, lag) of the longest stretches that repeat after ``lag`` words."""
    same = np.flatnonzero(ids[lag:] == ids[:-lag])
    if not len(same):
        return []
    cuts = np.flatnonzero(np.diff(same) > 1)
    first, last = same[np.append(0, cuts + 1)], same[np.append(cuts, len(same) - 1)]
    lengths = last - first + 1 + lag
    enough = lengths >= max(min_length, 2 * lag)
    return [(s, n, lag) for s, n in zip(first[enough].tolist(), lengths[enough].tolist(), strict=True)]


def _equal_from(ids: np.ndarray, at: int, lag: int) -> int:
    """Where the words from ``at`` on stop to equal those ``lag`` places later."""
    step = 64
    while True:
        later = ids[at + lag : at + lag + step]
        differ = ids[at : at + len(later)] != later
        if differ.any():
            return at + int(differ.argmax())
        at += len(later)
        if len(later) < step:
            return at
        step *= 2


def _equal_back(ids: np.ndarray, at: int, lag: int) -> int:
    """Where the words that end before ``at`` and equal those ``lag`` places later begin."""
    step = 64
    while at:
        start = max(0, at - step)
        differ = ids[start:at] != ids[start + lag : at + lag]
        if differ.any():
            return at - int(differ[::-1].argmax())
        at = start
        step *= 2
    return 0


def _slide(choose, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, for a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(ids: np.ndarray, grams: np.ndarray, size: int, period: int, runs) -> Iterator[tuple[int, int]]:
    """(lag, place) of equal window minima, ``period`` to twice that many words apart.

    ``grams`` names the ``size`` words from each place on.
    """
    ranks = grams.copy()
    for start, length, found in runs:
        if 2 * found <= size <= length:
            ranks[start : start + length - size + 1] = _NEVER
    width = 2 * size
    least = _slide(np.minimum, ranks, width)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero((_slide(np.maximum, np.concatenate([edge, least, edge]), width) == ranks) & (ranks != _NEVER))
    chosen = chosen[np.argsort(grams[chosen], kind="stable")]
    names = grams[chosen]
    # Groups that aren't repetitive lie at least half their size apart, so these rounds are few.
    for apart in range(1, len(chosen)):
        distance = chosen[apart:] - chosen[:-apart]
        near = (names[apart:] == names[:-apart]) & (distance < 2 * period)
        if not near.any():
            break
        near &= distance >= period
        yield from zip(distance[near].tolist(), chosen[:-apart][near].tolist(), strict=True)


def _place_of(part: np.ndarray, ids: np.ndarray) -> int:
    """The first place of ``part`` in ``ids``, or -1."""
    held, sought = ids.tobytes(), part.tobytes()
    at = held.find(sought)
    while at % ids.itemsize and at >= 0:
        at = held.find(sought, at + 1)
    return at // ids.itemsize if at >= 0 else -1


def _seeds_between(ids: np.ndarray, size: int, period: int, runs) -> Iterator[tuple[int, int]]:
    """(lag, place) where two runs of one short period meet and may form a run of a long one."""
    by_period: dict[int, list[tuple[int, int]]] = {}
    for start, length, found in runs:
        if 2 * found <= size and length >= period:
            by_period.setdefault(found, []).append((start, start + length))
    for short, places in by_period.items():
        places.sort()
        for (start, end), (following, last) in zip(places, places[1:], strict=False):
            if following > end or last < end + short:
                continue
            shift = _place_of(ids[end : end + short], ids[end - 2 * short + 1 : end])
            if shift < 0:
                continue
            lag = 2 * short - 1 - shift
            lag += -(-(period - lag) // short) * short
            while lag < 2 * period and lag <= end - start:
                yield lag, end - lag
                lag += short


def find_runs(
    ids: np.ndarray, longest: int, min_length: int = MIN_LENGTH, short_periods: int = SHORT_PERIODS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    ``ids`` are numbers that stand for words.  Texts that follow each other are parted by
    numbers found nowhere else, the last one included; ``longest`` is the greatest number
    of words in a text.  A run has at least ``min_length`` words and two periods, its
    smallest period counts, and no neighbouring word carries it on.
    """
    found: dict[tuple[int, int], int] = {}

    def add(start: int, length: int, period: int) -> None:
        # A run also repeats with multiples of its period.
        found[start, length] = min(period, found.get((start, length), period))

    for lag in range(1, min(short_periods, longest // 2 + 1)):
        for run in _stretches(ids, lag, min_length):
            add(*run)

    period = short_periods
    grams, size = ids.astype(np.uint64) * _ODD[0], 1
    while 2 * period <= longest:
        while 4 * size < period:
            following = np.concatenate([grams[size:], grams[:size]])
            grams = (grams ^ (grams >> np.uint64(29))) * _ODD[0] + (following ^ (following >> np.uint64(32))) * _ODD[1]
            size *= 2
        runs = [(start, length, p) for (start, length), p in found.items()]
        seeds = {*_seeds(ids, grams, size, period, runs), *_seeds_between(ids, size, period, runs)}
        lag_before, end = 0, 0
        for lag, at in sorted(seeds):
            if lag == lag_before and at < end:
                continue
            start, end = _equal_back(ids, at, lag), _equal_from(ids, at, lag)
            lag_before = lag
            if end - start >= max(lag, min_length - lag):
                add(start, end - start + lag, lag)
        period *= 2
    return sorted((start, length, p) for (start, length), p in found.items())


RESULT = pa.schema(
    [
        ("n_runs", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("period", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without what repeats the first period of a run."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def runs_of_texts(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, as (start, length, period) in words, and the collapsed text."""
    split = [t.split() for t in texts]  # bytes part at ASCII white space only
    counts = np.array([len(w) for w in split], np.int64)
    codes, _ = pd.factorize(np.array([w for words in split for w in words] + [None], object)[:-1])
    # A number of its own ends each text, so that no run goes over from one to the next.
    ends = np.cumsum(counts)
    ids = np.insert(codes.astype(np.int64), ends, len(codes) + np.arange(len(split)))
    starts = ends - counts + np.arange(len(split))
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in find_runs(ids, int(counts.max(initial=0))):
        text = int(np.searchsorted(starts, start, "right")) - 1
        by_text.setdefault(text, []).append((start - int(starts[text]), length, period))
    for i, words in enumerate(split):
        runs = sorted((s, p, n) for s, n, p in by_text.get(i, []))
        runs = [(s, n, p) for s, p, n in runs]
        yield runs, _collapsed(words, runs)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its runs and its text without their repeats.

    Returns the id; ``n_runs``; ``start``, ``length`` and ``period`` of the longest run
    (the first of equal ones, then the smallest period; null without a run); ``runs`` with
    the same for every run, by start and period; and ``collapsed``, the words that no run
    repeats, with one space between them.  Words part at ASCII white space and are counted
    from 0.

    Each document is worked on by itself, so repeated rows and ids give a row each.  Null
    and empty texts have no run and an empty ``collapsed``.  An empty table gives no rows.
    Other columns of ``docs`` are not read.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for runs, collapsed in runs_of_texts(utf8_texts(batch)):
                best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
                named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append((len(runs), *best, named, collapsed.decode()))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RESULT, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *RESULT.names])

    one = "struct<start: long, length: long, period: long>"
    schema = (
        f"id {read.schema['id'].dataType.simpleString()}, n_runs long, start long, length long, period long, "
        f"runs array<{one}>, collapsed string"
    )
    return read.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Runs and collapsed texts of ``periodic_runs`` as figures and digests, to compare corpora by.

    ``exponent_milli`` is how often the longest run's period fits into it, in thousandths;
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), "")
    return found.select(
        id_col,
        "n_runs",
        "start",
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
