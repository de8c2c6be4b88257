"""Token counts of whole texts, however long.

A byte-level BPE tokenizer first cuts a text into pieces (a word with the space
before it, a run of digits, ...) and then encodes each alone. Where one piece
ends and the next begins depends only on the text around, so two encodings that
started at different places agree for good once they share such a boundary.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer, processors

CHUNK = 1 << 16  # characters; longer texts are encoded in chunks
OVERLAP = 1 << 10
# The way this kind of tokenizer cuts a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + n): byte for n, byte in enumerate(rest)}


class TokenCounter:
    """Counts tokens as the tokenizer file does by default, without added begin or end tokens."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_file(path)
        # Offsets must include the space that a piece begins with.
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        self.chunk, self.overlap = chunk, overlap
        self.special = {t.content: n for n, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.longest_special = max(map(len, self.special), default=0)
        self.quick = self._quick_encoder(path)

    def _quick_encoder(self, path: str) -> tiktoken.Encoding | None:
        """A faster encoder with the file's vocabulary, if its token numbers follow the merge order."""
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        cut, model = stated["pre_tokenizer"] or {}, stated["model"]
        if stated["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
            return None
        letters, vocabulary = byte_letters(), model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        numbers = [vocabulary[left + right] for left, right in pairs]
        if numbers != sorted(numbers) or len(set(numbers)) < len(numbers):
            return None
        ranks = {bytes(letters[x] for x in token): n for token, n in vocabulary.items() if token not in self.special}
        return tiktoken.Encoding("quick", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return self.count_spliced(text)
        if self.quick:
            return len(self.quick.encode(text, allowed_special="all", disallowed_special=()))
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def boundaries(self, text: str, start: int, end: int) -> dict[int, int]:
        """Encode text[start:end]: where its pieces begin, and the tokens before each.

        Leaves out boundaries that the cut at ``end`` may have moved.
        """
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        found, last = {start: 0}, encoded.word_ids[:1]
        for n, (piece, (begin, _)) in enumerate(zip(encoded.word_ids, encoded.offsets)):
            if [piece] != last:
                found[start + begin], last = n, [piece]
        if end == len(text):
            return found | {end: len(encoded.ids)}
        surest = min(max(found), end - self.longest_special)
        return {at: n for at, n in found.items() if at <= surest}

    def count_spliced(self, text: str) -> int:
        """Tokens of a huge text, from overlapping chunks spliced where their pieces agree.

        The encoding is right from ``since`` on. If the next chunk shares no
        boundary with it, the overlap doubles, at most until it starts there. A
        chunk is at least as long as what it repeats, so that a very long word is
        not encoded over and over.
        """
        total, since, end = 0, 0, min(len(text), self.chunk)
        known = self.boundaries(text, 0, end)
        while end < len(text):
            overlap, further = self.overlap, min(len(text), end + max(self.chunk, end - since))
            while True:
                following = self.boundaries(text, max(since, end - overlap), further)
                common = known.keys() & following.keys()
                if common:
                    break
                overlap *= 2
            splice = max(common)
            total += known[splice] - known[since]
            known, since, end = following, splice, further
        return total + known[end] - known[since]


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """One counter per file and Python worker."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text column; NULL counts as empty.

    ``tokenizer_file`` must be readable on every executor.
    """

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        count = counter(tokenizer_file).count
        return pa.array([count(value.as_py() or "") for value in texts], pa.int64())

    return counts(text)
