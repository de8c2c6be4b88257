"""Quality rules: basic word counts, and compression bands against junk text.

Repetitive text compresses far better than prose, random characters hardly at
all. Short texts compress worse than long ones, so the limits go by length.

The lower limits come from texts labelled as clean: ``fit_floor``
draws them under the ratios of all those texts. The upper ones are
wide on purpose: they stop random characters, and menus or text strewn with symbols
compress better than prose, not worse.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

# From this many bytes on: smallest and largest ratio of compressed to plain size.
RATIO_BANDS = (
    (0, 0.25, 2.0),
    (100, 0.25, 1.2),
    (300, 0.2, 0.9),
    (1_000, 0.2, 0.8),
    (3_000, 0.18, 0.75),
    (10_000, 0.15, 0.7),
)
CHUNK_BYTES = 4096
# Smallest ratio of clean text at these lengths, in between by the logarithm of the
# length. Fitted to 1,628 labelled clean documents in four languages. Shorter texts
# say too little, and longer whole ones were too few; their chunks are still judged.
TEXT_LENGTHS = (100, 200, 400, 800, 1600, 3200, 6400, 12_800)
TEXT_FLOOR = (0.835, 0.588, 0.594, 0.512, 0.462, 0.455, 0.429, 0.418)
CHUNK_LENGTHS = (100, 200, 400, 800, 1600, 2800, CHUNK_BYTES)
CHUNK_FLOOR = (0.805, 0.587, 0.591, 0.514, 0.462, 0.458, 0.444)
ODD_CHUNK_PCT = 25  # a text fails if more of its bytes lie in chunks outside their band
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PCT = 20

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "ratio": "double", "odd_chunk_pct": "double", "kept": "boolean",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of ``WINDOW`` words that occurs twice or more."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    numbers = {word: n for n, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    windows, values = ids[:count], len(numbers)
    for shift in range(1, WINDOW):  # a window's words as digits of one number
        if values * len(numbers) >= 1 << 62:
            windows, values = np.unique(windows, return_inverse=True)[1], count
        windows, values = windows * len(numbers) + ids[shift:shift + count], values * len(numbers)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(WINDOW):
        inside[shift:shift + count] |= found
    return int(inside.sum())


def fit_floor(sizes: np.ndarray, ratios: np.ndarray, lengths: tuple[int, ...]) -> tuple[float, ...]:
    """Smallest ratio at each of the ``lengths``, from sizes and ratios of clean texts.

    A line with a bend at every length is laid through the ratios, and lowered at
    each as far as the lowest text from half to double that length lies under it.
    """
    known = (sizes >= lengths[0]) & (sizes <= lengths[-1])
    at, bends, ratios = np.log(sizes[known]), np.log(lengths), ratios[known]
    shares = np.stack([np.interp(at, bends, row) for row in np.eye(len(bends))], axis=1)
    middle = np.linalg.lstsq(shares, ratios)[0]
    below = ratios - shares @ middle
    return tuple(round(float(m + below[np.abs(at - bend) <= np.log(2)].min()), 3)
                 for m, bend in zip(middle, bends))


def in_band(ratio: float, size: int, lengths: tuple[int, ...], floor: tuple[float, ...]) -> bool:
    low, high = next((low, high) for least, low, high in reversed(RATIO_BANDS) if size >= least)
    if lengths[0] <= size <= lengths[-1]:
        low = np.interp(np.log(size), np.log(lengths), floor)
    return bool(low <= ratio <= high)


def measure(data: bytes, compress) -> tuple:
    """All ``MEASURES`` of one text, given as UTF-8."""
    text = data.decode()
    words = data.split()  # on bytes: at the six ASCII white-space characters
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PCT * len(words)
    ratio = len(compress(data)) / len(data) if data else 1.0
    odd = 0
    for at in range(0, len(data), CHUNK_BYTES):
        chunk = data[at:at + CHUNK_BYTES]
        odd += 0 if in_band(len(compress(chunk)) / len(chunk), len(chunk), CHUNK_LENGTHS, CHUNK_FLOOR) else len(chunk)
    odd_pct = 100 * odd / max(1, len(data))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, base_failed, ratio, odd_pct,
            not base_failed and in_band(ratio, len(data), TEXT_LENGTHS, TEXT_FLOOR) and odd_pct <= ODD_CHUNK_PCT)


def quality(text: Column) -> Column:
    """Measures of a text column as one struct with the fields of ``MEASURES``.

    A NULL text counts as empty, and an empty text fails for its few words. Every
    text is read whole.
    """

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in MEASURES.items()))
    def measures(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        rows = [measure(value.as_buffer().to_pybytes() if value.is_valid else b"", compress)
                for value in texts.cast(pa.large_binary())]
        kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays(
            [pa.array(column, kinds[kind]) for column, kind in zip(columns, MEASURES.values())], names=list(MEASURES))

    return measures(text)


def keep_good(documents: DataFrame) -> DataFrame:
    """Documents whose text passes the basic rules and the compression bands."""
    return documents.where(quality(F.col("text"))["kept"])
