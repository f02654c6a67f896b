"""Byte-level BPE in linear time, by longest matches and backtracking.

Merging pair by pair needs time that grows faster than the text. Here an Aho-Corasick automaton finds
the longest token at every position; tokens are then laid one after the other, and a token is taken
only if merging would really leave it beside the one before (`Vocabulary.adjacent`). Otherwise the next
shorter token is tried, and if none is left the last one is taken back. The one sequence in which all
neighbours are compatible is what merging gives. Bytes are mapped to the characters of the same number
(Latin-1), because the automaton works on strings.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import text_batches
from tillroll.llm.workers import tidy
from tillroll.session import ship_package

# How a text is split before merging; merges never cross these pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries kept per worker of each memo before it starts afresh.
MEMO_SIZE = 1 << 18
NEVER = 1 << 40
TWO_SPACES = re.compile(r"\s\s").search


class Vocabulary:
    """Encoder and decoder for a table of ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.memo: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for text, rank in self.ids.items():
            if len(text) > 1:
                parts = self._merged_below(text, rank)
                if len(parts) != 2:
                    continue  # merging never makes it: it only stands for a piece that equals it
                self.halves[rank] = (self.ids[parts[0]], self.ids[parts[1]])
            self.automaton.add_word(text, rank)
        self.automaton.make_automaton()
        self.sizes = [0] * (max(self.tokens) + 1)
        self.shorter = [-1] * len(self.sizes)  # the next shorter token that a token begins with
        for text, rank in self.ids.items():
            self.sizes[rank] = len(text)
            starts = (self.ids.get(text[:n], -1) for n in range(len(text) - 1, 0, -1))
            self.shorter[rank] = next((t for t in starts if t in self.halves or t >= 0 and len(self.tokens[t]) == 1), -1)

    def _merged_below(self, text: str, limit: int) -> list[str]:
        """What is left of a token's characters after all merges that come before its own."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ids.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= limit:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Goes back in time from the finished tokens. At each moment the boundary lies between the last
        part of the left token and the first part of the right one; they would have merged across it
        if their joint token came before the merges that took up either of them. Of equal ranks the
        leftmost merges first.
        """
        key = (left, right)
        known = self.memo.get(key)
        if known is not None:
            return known
        left_taken = right_taken = NEVER
        fits = True
        while True:
            joint = self.ids.get((self.tokens[left] + self.tokens[right]).decode("latin-1"), NEVER)
            if joint < left_taken and joint <= right_taken and joint < NEVER:
                fits = False
                break
            left_made = left if left in self.halves else -1
            right_made = right if right in self.halves else -1
            if left_made < 0 and right_made < 0:
                break
            if left_made > right_made or (left_made == right_made and left_taken >= right_taken):
                left_taken, left = left, self.halves[left][1]
            else:
                right_taken, right = right, self.halves[right][0]
        if len(self.memo) >= MEMO_SIZE:
            self.memo.clear()
        self.memo[key] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 characters of its bytes."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        size, shorter, memo, adjacent = self.sizes, self.shorter, self.memo, self.adjacent
        longest = [0] * len(piece)
        for end, token in self.automaton.iter(piece):
            longest[end - size[token] + 1] = token  # longer ones come later
        at, last, token = 0, -1, longest[0]
        taken: list[int] = []
        dead = bytearray(len(piece) + 1)  # positions from which the rest can't be completed
        while True:
            while token >= 0:
                if not dead[at + size[token]]:
                    if last < 0:
                        break
                    fits = memo.get((last, token))
                    if adjacent(last, token) if fits is None else fits:
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                last = token
                at += size[token]
                if at == len(piece):
                    return taken
                token = longest[at]
            else:
                dead[at] = 1
                back = taken.pop()
                at -= size[back]
                last = taken[-1] if taken else -1
                token = shorter[back]


class Chunks(dict):
    """Packed token ids of texts, put together from chunks that are worked out once.

    No piece of the split pattern reaches over a single white-space character from the left, so a text
    without two of them in a row can be cut before each space and line feed, and chunks that
    come again need no splitting. The key is the chunk without its leading space.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall

    def forget(self) -> None:
        """Drop what was worked out, but keep the vocabulary."""
        self.clear()
        self.vocabulary.memo.clear()

    def plain(self, text: str) -> bytes:
        ids = array("I")
        for piece in self.split(text):
            ids.extend(self.vocabulary.encode_piece(piece.encode().decode("latin-1")))
        return ids.tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MEMO_SIZE:
            self.clear()
        self[chunk] = packed = self.plain(chunk if chunk[:1] == "\n" else " " + chunk)
        return packed

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not TWO_SPACES(text):
            first, *rest = text.replace("\n", " \n").split(" ")
            return self.plain(first) + b"".join(map(self.__getitem__, rest))
        return self.plain(text)


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


_loaded: dict[str, Chunks] = {}


def _chunks(name: str) -> Chunks:
    """The encoder of a shipped rank file, loaded once per Python worker."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as file:
            _loaded[name] = Chunks(Vocabulary(read_ranks(file)))
    return _loaded[name]


def _ship(context: SparkContext, ranks_path: str) -> str:
    context.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, ranks_path: str, column: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    No special tokens are known: their strings are ordinary text. A null or empty text gives no ids.
    An existing column named like ``ids`` is replaced; all other columns and all rows stay.
    """
    ship_package(docs.sparkSession)
    name = _ship(docs.sparkSession.sparkContext, ranks_path)
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks(name)
        encoded = chunks.encode
        for batch in batches:
            for rows, _, _ in text_batches.slices(batch, column):
                texts = rows.column(rows.schema.get_field_index(column)).to_pylist()
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(map(encoded, texts), pa.binary())], names=[*rows.schema.names, ids])
        chunks.forget()

    return docs.mapInArrow(tidy(run), schema)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    ship_package(tokens.sparkSession)
    name = _ship(tokens.sparkSession.sparkContext, ranks_path)
    tokens = tokens.drop(column)
    schema = T.StructType([*tokens.schema.fields, T.StructField(column, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            known = {rank: token for token, rank in read_ranks(file).items()}.__getitem__
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            decoded = [b"".join(map(known, memoryview(p).cast("I"))) if p else b"" for p in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, column])

    return tokens.mapInArrow(tidy(run), schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again and give digests of both for each document."""
    ids = encode(docs.select("doc_id", "text"), ranks_path).drop("text")
    return decode(ids, ranks_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
