"""Finding stretches of a text that say the same words over and over.

A run is a stretch of words with a smallest period (words one period apart are
identical) that holds the period several times and can't be extended. Scraped
menus, stuck generators and padding look like this.

Short periods are found by comparing a text with itself at each lag. For longer
ones, the text is looked at in several scales. In each, the smallest hash within
every window marks a gram of words as a minimizer. Inside a run, minimizers come
back one period later, so equal neighbours give the period and a place to
extend from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.hashing import mixed

SHORT_PERIODS = 8  # periods up to this are found lag by lag
LEAST_WORDS, LEAST_REPEATS = 6, 4  # a run's shortest length: in words, and in periods
WORDS_HELD = 1 << 20  # words of several texts looked at together

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def lag_runs(words: np.ndarray, lag: int) -> np.ndarray:
    """All stretches that repeat themselves after ``lag`` words, as rows (start, end, lag)."""
    same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    same[1:-1] = words[lag:] == words[:-lag]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= max(LEAST_WORDS, LEAST_REPEATS * lag) - lag]
    return np.column_stack((edges[:, 0], edges[:, 1] + lag, np.full(len(edges), lag)))


def within_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` (a power of 2) neighbouring values."""
    reach = 1
    while reach < width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return values


def repeated_minimizers(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers that come back after more than size / 2 and up to ``size`` words, and that lag.

    ``grams`` holds the hash of the ``size`` words from each place on. A gram at
    least as long as the period can't return earlier than a period later. A run
    of four periods has room for a window and its copy one period on.
    """
    width = size // 2
    if len(grams) < 2 * width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    smallest = within_windows(grams, width, np.minimum)
    inner = slice(width - 1, len(grams) - width + 1)  # places that all their windows hold
    marked = np.zeros(len(grams), bool)
    marked[inner] = within_windows(smallest, width, np.maximum) == grams[inner]
    for edge, at in ((smallest[0], slice(0, width)), (smallest[-1], slice(len(grams) - width, None))):
        marked[at] |= grams[at] == edge
    places = np.flatnonzero(marked)
    places = places[np.argsort(grams[places], kind="stable")]
    lags = np.diff(places)
    near = (grams[places[1:]] == grams[places[:-1]]) & (lags > width) & (lags <= size)
    return places[:-1][near], lags[near]


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    done, step = 0, 64
    length = min(len(left), len(right))
    while done < length:
        end = min(done + step, length)
        differ = np.flatnonzero(left[done:end] != right[done:end])
        if len(differ):
            return done + int(differ[0])
        done, step = end, 2 * step
    return length


def extended(words: np.ndarray, places: np.ndarray, lags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Extend every seed (a place that repeats after its lag) to both sides; each stretch comes once."""
    last, end = 0, 0
    for lag, place in sorted(zip(lags.tolist(), places.tolist())):
        if lag == last and place + lag < end:
            continue
        start = place - agreement(words[:place][::-1], words[lag:place + lag][::-1])
        last, end = lag, place + lag + agreement(words[place:], words[place + lag:])
        yield start, end, lag


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs in several texts, as rows (start, end, period) by start and period.

    ``words`` holds a number for each word. The longest text comes first; each is
    followed by a number of its own, at ``ends``, which no run can hold.
    """
    found = [lag_runs(words, lag) for lag in range(1, SHORT_PERIODS + 1)]
    lengths = np.diff(ends, prepend=-1) - 1
    grams, size = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while True:
        longest = int(np.searchsorted(-lengths, -LEAST_REPEATS * (size // 2 + 1), side="right"))  # texts with room for a run
        if size > SHORT_PERIODS:
            if not longest:
                break
            part = words[:ends[longest - 1] + 1]
            grams = grams[:max(len(part) - size + 1, 0)]
            seeds = list(extended(part, *repeated_minimizers(grams, size)))
            found.append(np.array(seeds, np.int64).reshape(-1, 3))
        if len(grams) <= size:
            break
        grams = mixed(grams[:-size] * _LEFT + grams[size:] * _RIGHT)
        size *= 2
    runs = np.concatenate(found)
    start, end, period = runs.T
    runs = runs[end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also repeats after multiples of its period: the smallest counts.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def described(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs (start, length, period) of each text, given as its words, and the text without repeats."""
    order = sorted(range(len(texts)), key=lambda n: -len(texts[n]))
    numbers: dict[bytes, int] = {}
    words = np.empty(sum(map(len, texts)) + len(texts), np.int64)
    ends = np.cumsum([len(texts[n]) + 1 for n in order]) - 1
    for rank, (n, end) in enumerate(zip(order, ends.tolist())):
        words[end - len(texts[n]):end] = [numbers.setdefault(word, len(numbers)) for word in texts[n]]
        words[end] = -1 - rank
    runs = find_runs(words, ends)
    owners = np.searchsorted(ends, runs[:, 0])
    bounds = np.searchsorted(owners, np.arange(len(order) + 1))
    found, shorter = [np.empty((0, 3), np.int64)] * len(texts), [b""] * len(texts)
    for rank, n in enumerate(order):
        kept, own = texts[n], runs[bounds[rank]:bounds[rank + 1]]
        if len(own):
            begin = ends[rank] - len(kept)
            start, end, period = (own - [begin, begin, 0]).T
            found[n] = np.column_stack((start, end - start, period))
            repeats = np.zeros(len(kept) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, end, -1)
            kept = [kept[at] for at in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
        shorter[n] = b" ".join(kept)
    return found, shorter


def periodic_runs(text: Column) -> Column:
    """All runs of a text, and the text with each period said once.

    Returns a struct of ``runs``, an array of (start, length, period) by start and
    period, counted in words from 0, and ``collapsed``, the remaining words with
    single spaces: a word goes if any run holds it after that run's first period.
    Texts are taken whole, however long. NULL, empty and blank texts have no runs
    and collapse to an empty string.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found, shorter, held, size = [], [], [], 0

        def look() -> None:
            for kind, part in zip((found, shorter), described(held)):
                kind.extend(part)
            held.clear()

        for value in texts.cast(pa.large_binary()):
            held.append(value.as_buffer().to_pybytes().split() if value.is_valid else [])  # bytes: ASCII white space only
            size += len(held[-1])
            if size >= WORDS_HELD:
                look()
                size = 0
        if held:
            look()
        rows = np.concatenate([np.empty((0, 3), np.int64), *found])
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                        pa.StructArray.from_arrays([pa.array(column) for column in rows.T], fields=list(run)))
        return pa.StructArray.from_arrays([runs, pa.array(shorter, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])

    return runs_of(text)


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the strongest one, and digests to compare results by.

    The strongest run repeats its period most often, parts counted; ties go to the
    smaller start, then period. ``exponent_milli`` is 1000 times that number,
    rounded down. Documents without runs have NULLs there. ``runs_sha256`` is over
    a line ``start,length,period`` for each run. Repeated rows are all reported.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    stronger = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
