"""Removing lines that repeat across a corpus, also if a few words differ.

Lines are compared without case, punctuation and the value of digits. Equal ones
are one line. Others are compared if they share a run of words that similar lines
cannot fail to share, and the edit similarity of their words decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from ledgerlens.llm.common import ROW, broadcast_if_small, pin, row_key
from ledgerlens.llm.components import bucket_components

DROPPED = "__dropped__"
MIN_WORDS = 5  # shorter lines count as repeated only if they are equal
SIMILARITY = 0.8
RUN = 3  # words in a key
ALL_RUNS_TO = 15  # words up to which a line gives every run as a key
WORDS_HELD = 200_000  # words whose keys are made together
SKETCH_LONGS = 4  # a line's sketch has 64 bits in each
KEY_BYTES = 5  # of a key that is matched; lines that only agree in these are told apart later
PART_CHARS = 1 << 22  # characters of text whose keys are matched together, on average

_MARKS = re.compile(r"[^\w\n]+")
_DIGITS = re.compile(r"\d")
_GAPS = re.compile("  +")
_ASCII = "".join(_MARKS.sub(" ", _DIGITS.sub("0", chr(n).lower())) for n in range(128)).encode().ljust(256)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def normalised_lines(text: str) -> list[str]:
    """The lines of a text in lower case, every digit as 0, and other marks as single spaces."""
    if text.isascii():  # the same, but a character at a time by a table
        plain = _GAPS.sub(" ", text.encode().translate(_ASCII).decode())
    else:
        plain = _MARKS.sub(" ", _DIGITS.sub("0", text.lower()))
    return [line.strip() for line in plain.split("\n")]


def line_id(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode(errors="replace"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread whole numbers evenly over 64 bits."""
    values = (values ^ values >> np.uint64(32)) * _FACTORS[3]
    return values ^ values >> np.uint64(32)


def run_keys(lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of runs of words, and the number of the line each is from; similar lines share a key.

    A line of n words, the longer of a similar pair, differs by at most n // 5
    edits. Cut into one more block than that, it has an untouched block, which
    the other line has too. Such a block has 4 words or more, but 3 if n is 6, 7,
    10, 11 or 15. So lines of up to 15 words give all their runs of 3. In longer
    ones each run of 4 holds two runs of 3, of which the one with more letters
    (then the smaller hash) is enough: both lines choose the same. Long words are
    rarer, so fewer lines meet by chance. Lines of 5 words have one more key, for
    a change of the middle word.
    """
    numbers = {word: n for n, word in enumerate(dict.fromkeys(word for line in lines for word in line))}
    digests = np.fromiter((line_id(word) for word in numbers), np.uint64, len(numbers))
    letters = np.fromiter(map(len, numbers), np.int64, len(numbers))
    words = np.fromiter((numbers[word] for line in lines for word in line), np.int64)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    owner = np.repeat(np.arange(len(lines)), sizes)
    hashes, letters = digests[words], letters[words]
    count = len(words) - RUN + 1
    keys = mixed(sum(hashes[n:n + count] * _FACTORS[n] for n in range(RUN)))
    rank = np.minimum(sum(letters[n:n + count] for n in range(RUN)), 255).astype(np.uint64) << np.uint64(56) | ~keys >> np.uint64(8)
    whole = owner[:count] == owner[RUN - 1:]
    pair = whole[:-1] & whole[1:] & (owner[:count - 1] == owner[1:count])
    chosen = whole & (sizes[owner[:count]] <= ALL_RUNS_TO)
    chosen[:-1] |= pair & (rank[:-1] >= rank[1:])
    chosen[1:] |= pair & (rank[1:] >= rank[:-1])
    five = np.flatnonzero(sizes == 5)
    at = (np.cumsum(sizes) - sizes)[five]
    around = mixed(sum(hashes[at + n] * factor for n, factor in zip((0, 1, 3, 4), _FACTORS)) + np.uint64(1))
    return np.concatenate((keys[chosen], around)), np.concatenate((owner[:count][chosen], five))


class WordBits(dict):
    """Every word's one bit in a sketch, as a number."""

    def __missing__(self, word: str) -> int:
        self[word] = 1 << line_id(word) % (64 * SKETCH_LONGS)
        return self[word]


def lines_of(text: Column) -> Column:
    """Array of (line, id, words, sketch) of a text's lines with any word.

    ``id`` is a hash of the normalised line, ``line`` its number from 0, ``words``
    their count. A bit of ``sketch`` tells whether the words that fall on it are
    odd in number, so one edit turns at most two bits.
    """

    @F.arrow_udf("array<struct<line int, id long, words int, sketch array<long>>>")
    def lines(texts: pa.Array) -> pa.Array:
        places, ids, counts, sketches, offsets, bits = [], [], [], [], [0], WordBits()
        for value in texts:
            for number, line in enumerate(normalised_lines(value.as_py() or "")):
                if line:
                    words = line.split(" ")
                    places.append(number)
                    ids.append(line_id(line))
                    counts.append(len(words))
                    sketches.append(reduce(xor, map(bits.__getitem__, words)).to_bytes(8 * SKETCH_LONGS, "little"))
            offsets.append(len(places))
        each = pa.StructArray.from_arrays(
            [pa.array(places, pa.int32()), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(counts, pa.int32()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * SKETCH_LONGS, pa.int32()),
                                      pa.array(np.frombuffer(b"".join(sketches), np.int64)))],
            names=["line", "id", "words", "sketch"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), each)

    return lines(text)


def may_be_similar(left: Column, right: Column, longs: int = SKETCH_LONGS) -> Column:
    """False only for lines whose counts of words or sketches (``words``, ``sketch``) rule out similarity."""
    allowed = F.floor(F.greatest(left["words"], right["words"]) * (1 - SIMILARITY) + 1e-9)
    turned = sum(F.bit_count(left["sketch"][n].bitwiseXOR(right["sketch"][n])) for n in range(longs))
    return (F.abs(left["words"] - right["words"]) <= allowed) & (turned <= 2 * allowed)


def shared_keys(documents: DataFrame) -> DataFrame:
    """The keys (``bucket``) that different lines share, with the id of each such line (``item``).

    Most keys are of one line only. They travel packed, many to a row, and are
    sorted out before anything is done per row. Those of a row are close to each
    other, so it holds the steps from one to the next. Their bytes lie apart by
    place, as the higher ones are mostly 0 and take no room once compressed.
    """
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 64 + chars // PART_CHARS

    def packed(lines: dict[int, list[str]]) -> pa.RecordBatch:
        keys, owner = run_keys(list(lines.values()))
        keys >>= np.uint64(64 - 8 * KEY_BYTES)
        order = np.argsort(keys)
        keys, items = keys[order], np.fromiter(lines, np.uint64, len(lines))[owner[order]]
        found, starts = np.unique((keys * np.uint64(parts) >> np.uint64(8 * KEY_BYTES)).astype(np.int64), return_index=True)
        steps = np.diff(keys, prepend=np.uint64(0))
        steps[starts] = keys[starts]
        steps = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        pairs = [part.T.tobytes() + of.tobytes() for part, of in zip(np.split(steps, starts[1:]), np.split(items, starts[1:]))]
        return pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(pairs, pa.binary())],
            names=["part", "pairs"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, list[str]] = {}
        held = 0
        for batch in batches:
            for value in batch["text"]:
                for line in normalised_lines(value.as_py() or ""):
                    if line.count(" ") >= MIN_WORDS - 1 and (number := line_id(line)) not in lines:
                        lines[number] = line.split(" ")
                        held += len(lines[number])
                        if held >= WORDS_HELD:
                            yield packed(lines)
                            lines, held = {}, 0
        if lines:
            yield packed(lines)

    def unpacked(packed: bytes) -> np.ndarray:
        count = len(packed) // (KEY_BYTES + 8)
        steps = np.zeros((count, 8), np.uint8)
        steps[:, :KEY_BYTES] = np.frombuffer(packed, np.uint8, KEY_BYTES * count).reshape(KEY_BYTES, count).T
        return np.stack((steps.view("<i8")[:, 0].cumsum(), np.frombuffer(packed, np.int64, count, KEY_BYTES * count)), axis=1)

    def match(table: pa.Table) -> pa.Table:
        pairs = np.concatenate([unpacked(each) for each in table["pairs"].to_pylist()])
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(axis=1)))]
        same = np.concatenate(([False], pairs[1:, 0] == pairs[:-1, 0], [False]))
        pairs = pairs[same[1:] | same[:-1]]
        return pa.table({"bucket": pairs[:, 0], "item": pairs[:, 1]})

    return (documents.select("text").mapInArrow(pack, "part long, pairs binary")
            .groupBy("part").applyInArrow(match, "bucket long, item long"))


def edit_distance(left: list[str], right: list[str]) -> int:
    """Fewest words to insert, delete or replace; a column of the table is one whole number's bits."""
    start = next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    left, right = left[start:], right[start:]
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    if not left or not right:
        return len(left) + len(right)
    places: dict[str, int] = {}
    for n, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << n
    every, last, distance = (1 << len(left)) - 1, 1 << len(left) - 1, len(left)
    higher, lower = every, 0  # where the table rises or falls from one row to the next
    for word in right:
        same = places.get(word, 0)
        across = ((same & higher) + higher ^ higher) | same | lower
        rises, falls = lower | every & ~(across | higher), higher & across
        distance += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1 | 1, falls << 1
        higher, lower = (falls | ~(same | lower | rises)) & every, rises & (same | lower) & every
    return distance


def similar(left: Column, right: Column) -> Column:
    """Whether two normalised lines agree in at least ``SIMILARITY`` of their words, by edit distance."""

    @F.arrow_udf("boolean")
    def alike(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        def check(a: list[str], b: list[str]) -> bool:
            allowed = (1 - SIMILARITY) * max(len(a), len(b)) + 1e-9
            return abs(len(a) - len(b)) <= allowed and edit_distance(a, b) <= allowed
        return pa.array([check(a.as_py().split(" "), b.as_py().split(" ")) for a, b in zip(lefts, rights)], pa.bool_())

    return alike(left, right)


@F.arrow_udf(StringType())
def normalised_line(texts: pa.Array) -> pa.Array:
    return pa.array([normalised_lines(text.as_py())[0] for text in texts], pa.string())


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers; untouched where there are none."""
    kept = []
    for text, numbers in zip(texts, dropped):
        if numbers.is_valid:
            gone = set(numbers.as_py())
            kept.append("\n".join([line for n, line in enumerate(text.as_py().split("\n")) if n not in gone]))
        else:
            kept.append(text.as_py())
    return pa.array(kept, pa.string())


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Line numbers to drop from each document: all but the first of every group of similar lines.

    Returns the document's key and an array of numbers; documents that keep
    every line have no row. The first line is the one of the smallest doc_id
    (NULL last), then the topmost. Rows that agree in doc_id, source and text
    are one document.
    """
    keyed = documents.select(row_key().alias(ROW), "doc_id", "text")
    lines = pin(keyed.select(ROW, F.col("doc_id").isNull().alias("unnamed"), F.explode(lines_of(F.col("text"))).alias("x"))
                .select(ROW, "unnamed", "x.line", "x.id", F.struct("x.words", "x.sketch").alias("outline")))
    outlines = pin(lines.select(F.col("id").alias("item"), "outline").dropDuplicates(["item"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Compare the texts of both lines, each read from one document that has it."""
        pairs = pin(pairs.join(outlines.toDF("a", "left_outline"), "a").join(outlines.toDF("b", "right_outline"), "b")
                    .where(may_be_similar(F.col("left_outline"), F.col("right_outline"))).select(*pairs.columns))
        wanted = broadcast_if_small(pin(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        places = pin(lines.join(wanted, "id").groupBy("id").agg(F.min(F.struct(ROW, "line")).alias("at"))
                     .select("id", f"at.{ROW}", "at.line"))
        texts = pin(keyed.join(broadcast_if_small(places), ROW)
                    .select("id", normalised_line(F.get(F.split("text", "\n"), F.col("line"))).alias("words"))
                    .dropDuplicates(["id"]))
        return (pairs.join(texts.toDF("a", "left_words"), "a").join(texts.toDF("b", "right_words"), "b")
                .where(similar(F.col("left_words"), F.col("right_words"))).select(*pairs.columns))

    # Folded in half, a sketch still rules out nearly as many pairs, and less travels with every key.
    half = SKETCH_LONGS // 2
    folded = F.array(*[F.col("outline.sketch")[n].bitwiseXOR(F.col("outline.sketch")[n + half]) for n in range(half)])
    short = outlines.select("item", F.struct("outline.words", folded.alias("sketch")).alias("outline"))
    keys = pin(shared_keys(documents))
    roots = bucket_components(keys, keys, confirmed, short, partial(may_be_similar, longs=half))
    place = F.struct("unnamed", ROW, "line")
    grouped = lines.join(broadcast_if_small(roots), F.col("id") == F.col("item"), "left").select(
        F.coalesce("root", "id").alias("root"), ROW, "line", place.alias("place"))
    firsts = (grouped.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last"))
              .where("first < last").select("root", "first"))
    return (grouped.join(broadcast_if_small(pin(firsts)), "root").where("place <> first")
            .groupBy(ROW).agg(F.collect_set("line").alias(DROPPED)))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents with every group of similar lines kept only once, where it comes first.

    Other columns stay as they are, but ``n_chars``, if there, follows the text.
    A document that loses its last word this way is left out. NULL, empty and
    untouched texts stay.
    """
    gone = broadcast_if_small(pin(repeated_lines(documents)))
    joined = documents.withColumn(ROW, row_key()).join(gone, ROW, "left")
    changed = joined.withColumn("text", without_lines(F.col("text"), F.col(DROPPED)))
    kept = changed.where(F.col(DROPPED).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(DROPPED).isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(*documents.columns)
