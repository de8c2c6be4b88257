"""Several different segmentations of each text, sampled from a piece lattice.

All ways to write a text in pieces of a SentencePiece vocabulary form a lattice.
Adding Gumbel noise to the log-probability of every path and taking the ``k``
best is the same as drawing ``k`` different paths, one after the other, without
putting any back. An A-star search finds them without listing all paths: the
best noisy score below a node can be drawn before the node is opened, which is
an exact bound.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

SPACE = "\u2581"  # what the vocabulary writes for a space
DOCUMENTS_HELD = 32  # texts whose new words are laid out together
EDGES_HELD = 3_000_000  # of known words, about 30 bytes each; beyond that a task starts anew
SHARE_BITS = 32
END = 0
ASCII = 128
CODE_BITS = 21  # enough for every code point
NOISE_RANGE = 100.0  # Gumbel noise made from doubles spans less than this (about -4 to 45)


class Vocabulary:
    """Pieces of a SentencePiece model with their probabilities, as a tree of characters.

    The probability of a piece follows Zipf's law over the vocabulary's own
    order, as the scores of a BPE model are ranks.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        plain = [n for n in numbers if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
        plain.sort(key=lambda n: (-model.get_score(n), n))
        weights = -np.log(np.arange(len(plain)) + 2.0)
        weights -= np.logaddexp.reduce(weights)
        self.bytes = {int(model.id_to_piece(n)[1:-1], 16): n for n in numbers if model.is_byte(n)}
        self.unknown, self.rarest = model.unk_id(), float(weights[-1])
        self.ascii = np.array([self.bytes.get(byte, self.unknown) for byte in range(128)])

        nodes, branches = {"": 0}, {}
        pieces = [model.id_to_piece(n).replace(SPACE, " ") for n in plain]
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    branches[nodes[piece[:end - 1]] << CODE_BITS | ord(piece[end - 1])] = nodes[piece[:end]] = len(nodes)
        self.branches = np.array([*sorted(branches), np.iinfo(np.int64).max])
        self.children = np.array([branches.get(key, 0) for key in self.branches.tolist()])
        # Most characters are ASCII: their branches are looked up directly.
        self.direct = np.zeros((len(nodes), ASCII), np.int32)
        for key, child in branches.items():
            if (code := key & (1 << CODE_BITS) - 1) < ASCII:
                self.direct[key >> CODE_BITS, code] = child
        self.inner = np.zeros(len(nodes), bool)  # whether a longer piece begins like this
        self.inner[self.branches[:-1] >> CODE_BITS] = True
        self.token, self.weight = np.full(len(nodes), -1), np.zeros(len(nodes))
        ends = [nodes[piece] for piece in pieces]
        self.token[ends], self.weight[ends] = plain, weights

    def matches(self, codes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """All pieces at all places, by length: places, length, tokens, log-probabilities.

        ``left`` says how many characters a word has from each place on. A
        character that no piece covers gets its inverted code point as token.
        """
        places, nodes, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        while len(places):
            code = codes[places + length]
            child = self.direct[nodes, np.minimum(code, ASCII - 1)]  # the last one is a control character, which no piece holds
            rare = np.flatnonzero(code >= ASCII)
            keys = nodes[rare] << CODE_BITS | code[rare]
            branch = np.searchsorted(self.branches, keys)
            child[rare] = np.where(self.branches[branch] == keys, self.children[branch], 0)
            length += 1
            known = np.flatnonzero(child)
            places, nodes = places[known], child[known].astype(np.int64)
            whole = self.token[nodes] >= 0
            yield places[whole], length, self.token[nodes[whole]], self.weight[nodes[whole]]
            if length == 1:
                bare = np.ones(len(codes), bool)
                bare[places[whole]] = False
                bare = np.flatnonzero(bare)
                spelled = 1 + sum((codes[bare] >= limit).astype(int) for limit in (0x80, 0x800, 0x10000))
                yield bare, 1, ~codes[bare], self.rarest * spelled
            longer = self.inner[nodes] & (left[places] > length)
            places, nodes = places[longer], nodes[longer]


def stored(values: np.ndarray, at: int, more: np.ndarray) -> np.ndarray:
    """Write ``more`` into an array from a place on; a full one is moved to one of twice the size."""
    if at + len(more) > len(values):
        values = np.concatenate((values[:at], np.empty(max(at, 2 * len(more)), values.dtype)))
    values[at:at + len(more)] = more
    return values


class Lattice:
    """Piece lattices of words, as tables of what may follow each place in a word.

    Each word has a space before it; further ones belong to it. A state is a place
    in a word. Words that are added together have their states numbered by their
    distance from the word's end, so that those of all words are worked out
    together, the last characters first.
    """

    def __init__(self, vocabulary: Vocabulary, words: Collection[str] = ()):
        self.vocabulary = vocabulary
        self.states = self.edges = 0
        self.starts = np.empty(0, np.int64)  # of each word, in the order added
        self.first = np.zeros(1, np.int64)  # a state's first edge
        self.source, self.target, self.token = (np.empty(0, np.int32) for _ in range(3))
        self.weight = np.empty(0)  # log-probability of an edge among those of its state
        self.reach = np.empty(0)  # state number plus the share of its edges up to this one
        if words:
            self.add(words)

    def add(self, words: Collection[str]) -> None:
        """Lay out more words. What is known of others doesn't change."""
        codes = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(codes))
        states = np.empty(len(codes) + 1, np.int64)
        states[np.argsort(left, kind="stable")] = np.arange(1, len(codes) + 1)

        found = [(states[at], np.where(left[at] == length, END, states[at + length]), token, weight)
                 for at, length, token, weight in self.vocabulary.matches(codes, left)]
        counts = np.zeros(len(codes) + 2, np.int64)
        for state, *_ in found:
            counts[state + 1] += 1
        first = np.cumsum(counts)
        free, edges = first.copy(), first[-1]
        source = np.repeat(np.arange(len(codes) + 1, dtype=np.int32), np.diff(first))
        target, tokens, weights, shares = np.empty(edges, np.int32), np.empty(edges, np.int32), np.empty(edges), np.empty(edges)
        for state, following, token, weight in reversed(found):  # long pieces first: they are the likeliest
            at = free[state]
            free[state] += 1
            target[at], tokens[at], weights[at] = following, token, weight

        total = np.zeros(len(codes) + 1)  # log of the summed probability of all endings
        begin = 1
        for size in np.bincount(left)[1:].tolist():
            firsts = first[begin:begin + size + 1]
            part, begins, counts = slice(firsts[0], firsts[-1]), firsts[:-1] - firsts[0], np.diff(firsts)
            weights[part] += total[target[part]]
            top = np.maximum.reduceat(weights[part], begins)
            odds = np.exp(weights[part] - np.repeat(top, counts))
            sums = np.add.reduceat(odds, begins)
            shares[part] = odds / np.repeat(sums, counts)
            total[begin:begin + size] = top + np.log(sums)
            begin += size
        # Shares are whole multiples of 2^-SHARE_BITS, so that their sums don't depend on the words added before.
        reach = np.cumsum(np.round(np.ldexp(shares, SHARE_BITS)))
        reach = np.ldexp(reach - np.repeat(np.concatenate(([0], reach))[first[:-1]], np.diff(first)), -SHARE_BITS)
        reach = np.minimum(reach, 1)
        reach[first[2:] - 1] = 1

        old, self.states = self.states, self.states + len(codes)
        self.starts = np.concatenate((self.starts, states[ends - lengths] + old))
        self.first = stored(self.first, old + 1, first[1:] + self.edges)
        self.source = stored(self.source, self.edges, source + old)
        self.target = stored(self.target, self.edges, np.where(target == END, END, target + old))
        self.token = stored(self.token, self.edges, tokens)
        self.weight = stored(self.weight, self.edges, np.minimum(weights - total[source], 0))
        self.reach = stored(self.reach, self.edges, source + (old + reach))
        self.edges += int(edges)

    def walk(self, states: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from every state to the end of its word: edges, and whose they are."""
        active, edges, owners = np.arange(len(states)), [], []
        lengths = np.zeros(len(states), np.int64)
        while len(active):
            drawn, edge = states + random.random(len(states)), self.first[states]
            on = np.flatnonzero(self.reach[edge] <= drawn)
            while len(on):
                edge[on] += 1
                on = on[self.reach[edge[on]] <= drawn[on]]
            edges.append(edge)
            owners.append(active)
            lengths[active] += 1
            states = self.target[edge]
            active, states = active[states != END], states[states != END]
        begins = np.cumsum(lengths) - lengths
        path = np.empty(lengths.sum(), np.int64)
        for step, (edge, owner) in enumerate(zip(edges, owners)):
            path[begins[owner] + step] = edge
        return path, np.repeat(np.arange(len(lengths)), lengths)

    def tokens(self, edges: np.ndarray) -> np.ndarray:
        """Token numbers of a path, with characters outside the vocabulary as bytes."""
        tokens = self.token[edges]
        plain = (tokens < 0) & (tokens >= -ASCII)  # mostly line breaks
        tokens[plain] = self.vocabulary.ascii[~tokens[plain]]
        if len(tokens) and tokens.min() < 0:
            spelled = [[t] if t >= 0 else [self.vocabulary.bytes.get(b, self.vocabulary.unknown) for b in chr(~t).encode(errors="replace")]
                       for t in tokens.tolist()]
            tokens = np.array([t for part in spelled for t in part])
        return tokens.astype(np.int32)


def sample(lattice: Lattice, states: np.ndarray, k: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """Draw up to ``k`` different paths: edges, log-probability, log of the inclusion score.

    The inclusion score is the chance that a path's noisy score exceeds the best
    one left out. Fewer paths come back only if the lattice has no more.
    """
    source, weight = lattice.source, lattice.weight
    waiting: list[tuple] = []  # highest bound first; each stands for all paths that leave another one at a place

    found, bound = [], -np.log(random.exponential())
    edges, words = lattice.walk(states, random)
    start = 0
    while True:
        steps = weight[edges]
        before = np.cumsum(steps) - steps
        found.append((edges, float(steps.sum())))
        with np.errstate(divide="ignore"):
            masses = before[start:] + np.log(-np.expm1(steps[start:]))  # to leave the path right here
        useful = k + 1 - len(found)
        near = np.arange(len(masses))
        if len(masses) > useful:
            near = np.flatnonzero(masses > np.partition(masses, -useful)[-useful] - NOISE_RANGE)
        noisy = -np.logaddexp(-bound, np.log(random.exponential(size=len(near))) - masses[near])
        for best in np.argsort(-noisy)[:useful]:
            at = near[best]
            if masses[at] > -np.inf:
                place = start + int(at)
                heapq.heappush(waiting, (-noisy[best], len(found), place, (edges, words, float(before[place]), {int(edges[place])})))
        if len(found) == k or not waiting:
            break
        negative, _, place, (old, owners, mass, taken) = heapq.heappop(waiting)
        bound, state = -negative, source[old[place]]
        others = np.array([e for e in range(lattice.first[state], lattice.first[state + 1]) if e not in taken])
        chances = np.exp(weight[others])
        turn = int(others[min(np.searchsorted(np.cumsum(chances), random.random() * chances.sum(), side="right"), len(others) - 1)])
        left = chances.sum() - np.exp(weight[turn])
        if len(others) > 1 and left > 0:
            again = -np.logaddexp(-bound, np.log(random.exponential()) - mass - np.log(left))
            heapq.heappush(waiting, (-again, len(found), place, (old, owners, mass, taken | {turn})))
        word, target = owners[place], lattice.target[turn]
        rest, whose = lattice.walk(np.concatenate(([target] if target != END else [], states[word + 1:])).astype(np.int64), random)
        edges = np.concatenate((old[:place], [turn], rest))
        words = np.concatenate((owners[:place], [word], whose + word + (target == END)))
        start = place + 1
    threshold = -waiting[0][0] if waiting else -np.inf

    def inclusion(log_probability: float) -> float:
        ahead = log_probability - threshold
        return float(ahead if ahead < -30 else np.log(-np.expm1(-np.exp(min(ahead, 30)))))

    return [(edges, log_probability, inclusion(log_probability)) for edges, log_probability in found]


class Numbers(dict):
    """A number for each different word, in the order of asking."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def spaced_words(text: str) -> list[str]:
    """The words of a text without the space before each, the first one's being implied. More spaces stay with their word."""
    return [word[1:] for word in re.findall(" +[^ ]*", " " + text)] if "  " in text or text.startswith(" ") else text.split(" ")


@lru_cache(maxsize=2)
def spellings(model_file: str) -> list[bytes]:
    """What each token of a model stands for. Control tokens stand for nothing."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [b"" if model.is_control(n) else bytes([int(model.id_to_piece(n)[1:-1], 16)]) if model.is_byte(n)
            else model.id_to_piece(n).replace(SPACE, " ").encode() for n in range(model.get_piece_size())]


def decoded(tokens: Column, model_file: str) -> Column:
    """The text that an array of tokens stands for; the first word's space is left out.

    It gives back every text that ``sample_segmentations`` has encoded, NULL as an
    empty one. Bytes that aren't UTF-8 become replacement characters. NULL tokens
    stay NULL; a token number outside the vocabulary is an error.
    """

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        known = spellings(model_file)
        joined = [b"".join([known[token] for token in array.as_py()]).decode(errors="replace") if array.is_valid else None for array in arrays]
        return pa.array([text and text.removeprefix(" ") for text in joined], pa.string())

    return texts(tokens)


@lru_cache(maxsize=2)
def vocabulary_of(model_file: str) -> Vocabulary:
    """One vocabulary per model and Python worker."""
    return Vocabulary(model_file)


def sample_segmentations(documents: DataFrame, model_file: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Encode every text in up to ``k`` different ways.

    Returns ``doc_id``, ``sample`` (from 1, in the order drawn), ``tokens``,
    ``log_probability`` and ``log_inclusion``. Texts are encoded whole; decoding
    the tokens gives the text back. NULL and empty texts have one segmentation,
    without tokens. The noise depends on ``seed``, doc_id and text alone, so
    repeated rows get equal samples. ``model_file`` must be readable on every
    executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model_file)
        numbers, lattice = Numbers(), Lattice(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_HELD):
                part = batch.slice(at, DOCUMENTS_HELD)
                if lattice.edges > EDGES_HELD:
                    numbers, lattice = Numbers(), Lattice(vocabulary)
                known = len(numbers)
                words = [np.array(list(map(numbers.__getitem__, spaced_words(text)))) if text else None for text in part["text"].to_pylist()]
                if len(numbers) > known:
                    lattice.add(list(islice(numbers, known, None)))
                rows = []
                for doc_id, noise, own in zip(part["doc_id"].to_pylist(), part["noise"].to_pylist(), words):
                    drawn = [(None, 0.0, 0.0)] if own is None else sample(
                        lattice, lattice.starts[own], k, np.random.default_rng(noise & (1 << 64) - 1))
                    rows += [(doc_id, n, np.empty(0, np.int32) if edges is None else lattice.tokens(edges), weight, score)
                             for n, (edges, weight, score) in enumerate(drawn, 1)]
                kinds = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    names=["doc_id", "sample", "tokens", "log_probability", "log_inclusion"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.xxhash64("doc_id", "text", F.lit(seed)).alias("noise"))
    return rows.mapInArrow(encode, "doc_id long, sample int, tokens array<int>, log_probability double, log_inclusion double")
