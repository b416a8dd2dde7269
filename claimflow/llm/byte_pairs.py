"""Byte-level BPE by a table of last tokens, one for each prefix.

Every prefix of a byte string has its own encoding, and that encoding has one last token.
So a string of n bytes needs n table entries: the last token of a prefix is the token that
ends there and may follow the last token of the prefix before it. Appending bytes only adds
entries. An edit changes entries from its place on, until as many entries as the longest
token has bytes are as before; the rest still holds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import documents
from claimflow.llm.tokens import WordTable, piece, spaced_words
from claimflow.llm.words import slices

#: Splits a text into the strings that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PAIRS = 2_000_000
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(PATTERN)
        self.follows: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[bytes, bytes] | None] = {}

    def halves(self, token: int) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None for a token that no text is encoded with.

        The halves of a single byte are that byte and nothing.
        """
        if token not in self.made_of:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
                if rank == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = (parts[0], b"".join(parts[1:])) if len(parts) < 3 else None
        return self.made_of[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The tokens that lie at one side of a token while it is being made, latest first.

        Each with the ranks at which it comes into being and is merged into the next.
        """
        found, until = [], NEVER
        while True:
            data = self.tokens[token]
            found.append((data, token if len(data) > 1 else -1, until))
            if len(data) == 1:
                return found
            until, token = token, self.ranks[self.halves(token)[side]]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether an encoding can have token b right behind token a.

        It can't if some token at the end of a, while a is being made, would sooner merge with
        one at the start of b. Of equal ranks the merge further left comes first.
        """
        known = self.follows.get((a, b))
        if known is None:
            if len(self.follows) > KNOWN_PAIRS:
                self.follows.clear()
            known = True
            starts = self.edge(b, 0)
            for left, left_from, left_until in self.edge(a, 1):
                for right, right_from, right_until in starts:
                    if left_from < right_until and right_from < left_until:
                        rank = self.ranks.get(left + right, NEVER)
                        if rank < left_until and rank <= right_until and rank < NEVER:
                            known = False
            self.follows[a, b] = known
        return known

    def extend(self, data: bytes, last: list[int], to: int) -> None:
        """Add the last token of each prefix of `data` from len(last) up to `to` bytes; last[0] is unused."""
        ranks = self.ranks
        for end in range(len(last), to + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if token is not None and self.halves(token) and (not start or self.may_follow(last[start], token)):
                    break
            else:
                raise ValueError("the ranks lack a single byte")
            last.append(token)

    def read_back(self, last: list[int]) -> list[int]:
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of one string that the split pattern does not cut."""
        token = self.ranks.get(data)
        if token is not None and self.halves(token):
            return [token]
        last = [-1]
        self.extend(data, last, len(data))
        return self.read_back(last)

    def encode(self, text: str) -> list[int]:
        return [x for part in self.split.findall(text) for x in self.encode_bytes(part.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """One string with its table, for exact appends and edits; no split pattern applies."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self.pairs.extend(self.data, self.last, len(self.data))

    def edit(self, start: int, stop: int, data: bytes) -> int:
        """Replace bytes start to stop; returns how many entries were made anew."""
        old, moved = self.last, start + len(data) - stop
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[: start + 1]
        same = 0
        while len(self.last) <= len(self.data):
            end = len(self.last)
            self.pairs.extend(self.data, self.last, end)
            same = same + 1 if end > start + len(data) and self.last[end] == old[end - moved] else 0
            if same >= self.pairs.longest:
                self.last += old[end - moved + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        return self.pairs.read_back(self.last)


@lru_cache(maxsize=1)
def _worker_table(path: str) -> tuple[BytePairs, WordTable]:
    """One table for all tasks of a Python worker."""
    pairs = BytePairs(read_ranks(path))

    def ids(keys: list[str]) -> Iterator[np.ndarray]:
        for key in keys:
            yield np.array(pairs.encode(piece(key)), np.uint32)

    return pairs, WordTable(spaced_words, ids)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of each row's whole text.

    `ranks` is the path of a tiktoken rank file. Null and empty texts have no ids. Rows are
    encoded one by one, so repeated ones do no harm; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = _worker_table(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = table.encode(part.column("text").fill_null("").to_pylist())
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of `encode_documents` with the bytes that their ids stand for, as `data`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = _worker_table(ranks)
        for batch in batches:
            for part in slices(batch, "ids"):
                data = [pairs.decode(np.frombuffer(x, "<u4").tolist()) for x in part.column("ids").to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return encoded.mapInArrow(rows, "doc_id long, ids binary, data binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with checksums of the ids and of the text decoded from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode_documents(encode_documents(documents(spark, folder), path), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
