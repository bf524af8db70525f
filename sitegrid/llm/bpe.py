"""Encode texts as byte-pair tokens and decode them again, in constant memory.

Merges happen in the order of the merge list, so a token near the end of what was read may
still change when more bytes arrive, but only within a bounded distance. That distance is worked out from
the merge list once. The encoder emits a token as soon as it lies further back and
forgets its bytes; a run of letters of any length is encoded in a small buffer.
"""

from __future__ import annotations

import codecs
import functools
import json
from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# What the byte-level pre-tokenizer of the public vocabulary files splits texts into.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_KEPT_PIECES = 200_000
_SHORT = 64  # characters up to which a piece's tokens are remembered
_BLOCK = 4096


def _letters_of_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself, or the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of the text read so far can still change their tokens.

    Text to come can only change a merge whose right part reaches into it, and thereby where
    the left part's token ends. A later merge carries the change on if its right part begins with that
    left part. The longest such chain, in bytes, is the bound.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        carried = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), carried + len(left))
    return max(reach.values(), default=0)


class Tokenizer:
    """A byte-level byte-pair vocabulary, from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, to_byte = spec["model"], _letters_of_bytes()
        added = spec.get("added_tokens") or []
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in neighbouring characters are not supported")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = model["vocab"]
        self.texts = {i: bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode() for token, i in ids.items()}
        self.texts |= {token["id"]: token["content"].encode() for token in added}
        self.added = {token["content"]: token["id"] for token in added}
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self._split = regex.compile(SPLIT)
        self._of_byte = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda item: item[1])]
        self._ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [ids[a + b] for a, b in pairs]
        made = set(self._of_byte)
        for (a, b), merged in zip(self._ranks, self._merged, strict=True):
            if a not in made or b not in made or merged in made:
                raise ValueError("each merge must join two tokens made before it into a new one")
            made.add(merged)
        self.lookahead = sufficient_lookahead((self.texts[a], self.texts[b]) for a, b in self._ranks)
        self._buffer = self.lookahead + 2 * max(len(self.texts[i]) for i in made)
        self._known: dict[str, tuple[int, ...]] = {}

    def _merge(self, data: bytes) -> list[int]:
        """The tokens of one piece: always the earliest merge of the list, from left to right."""
        ids, rank_of, merged = [self._of_byte[b] for b in data], self._ranks.get, self._merged
        never = len(merged)
        ranks = list(map(rank_of, zip(ids, ids[1:]), repeat(never)))
        while ranks and (rank := min(ranks)) < never:
            k = ranks.index(rank)
            ids[k : k + 2] = (merged[rank],)
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((ids[k - 1], ids[k]), never)
            if k < len(ranks):
                ranks[k] = rank_of((ids[k], ids[k + 1]), never)
        return ids

    def encode_piece(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """The tokens of one piece that arrives in chunks, each as soon as it is certain."""
        held = b""
        for chunk in chunks:
            held += chunk
            start = 0
            while len(held) - start >= self._buffer:
                end = start + self._buffer
                certain = end - self.lookahead
                for token in self._merge(held[start:end]):
                    if start + len(self.texts[token]) > certain:
                        break
                    start += len(self.texts[token])
                    yield token
            held = held[start:]
        yield from self._merge(held)

    def _tokens_of(self, piece: str) -> Iterable[int]:
        if len(piece) > _SHORT:
            return self.encode_piece(piece[k : k + _BLOCK].encode() for k in range(0, len(piece), _BLOCK))
        if len(self._known) >= _KEPT_PIECES:
            self._known.clear()
        tokens = self._known[piece] = tuple(self._merge(piece.encode()))
        return tokens

    def _pieces(self, text: str) -> Iterator[Iterable[int]]:
        """The tokens of each piece of a text, in reading order."""
        start, known = 0, self._known
        for found in self._added.finditer(text) if self._added else ():
            for piece in self._split.finditer(text, start, found.start()):
                yield self._tokens_of(piece[0])
            yield (self.added[found[0]],)
            start = found.end()
        for piece in self._split.finditer(text, start):
            yield known.get(piece[0]) or self._tokens_of(piece[0])

    def encode(self, text: str) -> Iterator[int]:
        """The tokens of a whole text; the contents of added tokens are those tokens."""
        return chain.from_iterable(self._pieces(text))

    def decode(self, tokens: Iterable[int]) -> Iterator[str]:
        """The text of tokens, piece by piece.

        A character whose bytes lie in two tokens appears when its last byte does. Bytes that are no valid
        UTF-8 become U+FFFD, unknown ids nothing.
        """
        state, tokens = codecs.getincrementaldecoder("utf-8")("replace"), iter(tokens)
        while block := list(islice(tokens, _BLOCK)):
            yield state.decode(b"".join(self.texts.get(i, b"") for i in block))
        yield state.decode(b"", final=True)


@functools.lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, made once for each Python worker."""
    return Tokenizer(definition)


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer's JSON file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(spark: SparkSession, definition: str):
    """A function from a text column to a column of token ids; a NULL text has none.

    The vocabulary, a few MB whatever the data, is sent to each executor once.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, ids, ends = load_tokenizer(shared.value), [], [0]
        for text in texts:
            ids.append(np.fromiter(tokenizer.encode(text.as_py() or ""), np.int32))
            ends.append(ends[-1] + len(ids[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))

    return encode.asNondeterministic()  # or Spark may encode once for each use of the column


def decoder(spark: SparkSession, definition: str):
    """A function from a column of token ids to their text; NULL is an empty text."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(shared.value)
        return pa.array(["".join(tokenizer.decode(row.values.to_numpy() if row.is_valid else ())) for row in tokens], pa.string())

    return decode


def id_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
