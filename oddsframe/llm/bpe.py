"""Byte-level BPE encoding and decoding of whole texts with a given tokenizer file.

The encoder is built once, broadcast, and lives in each Python worker together
with the pieces it has already merged. Texts are encoded in their own row.
"""

from __future__ import annotations

import heapq
import json
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.llm.texts import Shared, add_columns

# How byte-level BPE splits text into pieces before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+").replace(r"\s", r"\p{White_Space}").replace(
              r"\S", r"\P{White_Space}")
# Merged pieces remembered by a worker; when full, it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Token ids of text pieces, as little-endian unsigned 32-bit integers.

    A dictionary of the pieces seen so far; a new piece is merged when it is
    looked up.
    """

    def __init__(self, definition: dict):
        super().__init__()
        letters = byte_letters()
        model = definition["model"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.strings = [b""] * (max([*model["vocab"].values(), *self.special.values()]) + 1)
        for token, i in model["vocab"].items():
            self.strings[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = model["vocab"][letter]
        self.merges = {}
        for rank, (a, b) in enumerate(map(self._pair, model["merges"])):
            vocab = model["vocab"]
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        self.split = regex.compile(PIECES).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None

    def __reduce__(self):
        return _restored, ({k: v for k, v in vars(self).items() if k not in ("split", "marks")},
                           self.marks and self.marks.pattern)

    @staticmethod
    def _pair(merge) -> list[str]:
        return merge.split(" ") if isinstance(merge, str) else merge

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = array("I", self.merge(piece.encode())).tobytes()
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring symbols, lowest merge rank first and leftmost among equals.

        Symbols form a doubly linked list. Candidate merges wait in a heap; one
        whose symbols have changed since it was pushed is stale and skipped.
        """
        symbols = [self.first[b] for b in piece]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = self.merges
        # A heap entry: rank, left position, merged symbol, left and right symbol.
        heap = [(merges[pair][0], i, merges[pair][1], *pair)
                for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            _, i, new, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= end or symbols[j] != b:
                continue
            symbols[i], symbols[j] = new, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((new, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1], new, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], new))):
                heapq.heappush(heap, (found[0], h, found[1], symbols[h], new))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text. Special tokens written in it are single tokens."""
        if self.marks is None or not self.marks.search(text):
            return b"".join(map(self.__getitem__, self.split(text)))
        return b"".join(
            array("I", [self.special[part]]).tobytes() if i % 2
            else b"".join(map(self.__getitem__, self.split(part)))
            for i, part in enumerate(self.marks.split(text)))

    def decode(self, ids: bytes) -> str:
        """The text of some token ids; bytes that are not UTF-8 become U+FFFD."""
        strings = self.strings
        return b"".join([strings[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(
            "utf-8", "replace")


def _restored(state: dict, marks: str | None) -> Encoder:
    encoder = Encoder.__new__(Encoder)
    vars(encoder).update(state, split=regex.compile(PIECES).findall,
                         marks=marks and regex.compile(marks))
    return encoder


def load_encoder(spark: SparkSession, tokenizer_file: str):
    """Read a byte-level BPE ``tokenizer.json`` on the driver and broadcast it.

    Its size is that of the vocabulary, whatever the size of the corpus.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        return Shared(spark, Encoder(json.load(file)))


def encode_texts(documents: DataFrame, encoder) -> DataFrame:
    """Add ``token_ids``: the tokens of ``text`` as little-endian unsigned 32-bit integers.

    That is the layout in which training loaders map token files into memory.
    A null or empty text gives no tokens. No beginning or end token is added.
    An input column ``token_ids`` is replaced.
    """
    def encode(texts):
        return [[encoder.value.encode(t.decode()) for t in texts]]

    return add_columns(documents, [T.StructField("token_ids", T.BinaryType())], encode)


def decode_tokens(encoded: DataFrame, encoder) -> DataFrame:
    """Add ``decoded_text``: the text that ``token_ids`` stand for (null as no tokens)."""
    def decode(ids):
        return [[encoder.value.decode(i) for i in ids]]

    return add_columns(encoded, [T.StructField("decoded_text", T.StringType())], decode,
                       text="token_ids")


def token_digests(documents: DataFrame, encoder) -> DataFrame:
    """Per document: ``n_tokens`` and SHA-256 digests of its tokens and of the text decoded
    from them, to compare two encodings of a corpus without keeping either."""
    def round_trip(texts):
        ids = [encoder.value.encode(t.decode()) for t in texts]
        return [ids, [encoder.value.decode(i) for i in ids]]

    # Both ways in one pass, so that a task needs one worker with one vocabulary.
    decoded = add_columns(documents.select("doc_id", "text"), [
        T.StructField("token_ids", T.BinaryType()), T.StructField("decoded_text", T.StringType())],
        round_trip, drop_text=True)
    return decoded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))
