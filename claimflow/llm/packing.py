"""Training sequences packed from whole documents, with next to no padding.

Each task packs its own documents as they come. A document's last tokens go to the open
sequence that keeps the numbers of open sequences at each fill level small: of all levels
it fits, the one with the least sum of squared counts afterwards. At the end, what is left
in open sequences is cut to fill them one by one.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import documents
from claimflow.llm.tokens import bare_word_table
from claimflow.llm.words import slices

CAPACITY = 4096
END_ID = 2
_ROW = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Gives out finished sequences, each a list of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) - len(ids) % self.capacity
        for at in range(0, whole, self.capacity):
            yield [Piece(doc_id, at, ids[at : at + self.capacity], len(ids))]
        rest = Piece(doc_id, whole, ids[whole:], len(ids))
        if size := len(rest.ids):
            level = self._level(size)
            sequence = [rest]
            if level:
                self.levels[level] -= 1
                sequence = self.open[level].pop() + sequence
            if level + size == self.capacity:
                yield sequence
            else:
                self.levels[level + size] += 1
                self.open[level + size].append(sequence)

    def _level(self, size: int) -> int:
        """Where `size` more tokens raise the sum of squared counts least; 0 opens a sequence.

        Taking a sequence from a level with n lowers the sum by 2n - 1, putting one on a
        level with n raises it by 2n + 1, and a full sequence leaves the count.
        """
        room = self.capacity - size
        taken = 1 - 2 * self.levels[: room + 1]
        put = 2 * self.levels[size:] + 1
        put[room] = 0
        change = taken + put
        change[self.levels[: room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = put[0]
        return room - int(np.argmin(change[::-1]))

    def finish(self) -> Iterator[list[Piece]]:
        """Fill the open sequences with pieces of each other.

        The last one is cut into parts whose lengths are powers of two, which need no padding.
        """
        left = [x for level in sorted(self.open, reverse=True) for sequence in self.open[level] for x in sequence]
        total = sum(len(x.ids) for x in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << k for k in reversed(range(self.capacity.bit_length())) if (total % self.capacity) >> k & 1]
        left.reverse()
        for size in sizes:
            sequence = []
            while size:
                piece = left.pop()
                part = piece._replace(ids=piece.ids[:size])
                sequence.append(part)
                size -= len(part.ids)
                if len(part.ids) < len(piece.ids):
                    left.append(piece._replace(start=piece.start + len(part.ids), ids=piece.ids[len(part.ids) :]))
            yield sequence


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack the tokens of all texts into sequences of at most `capacity` tokens.

    `tokenizer` is the path of a tokenizers file that drops white space; each document ends
    with `end_id`. One row per piece of a document: doc_id, start (its ids before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in that
    sequence. Every id lies in exactly one piece. A null or empty text is its end token alone;
    repeated rows are packed each; an empty table has no pieces; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bare_word_table(tokenizer)
        packer = Packer(capacity)
        sequence_id = TaskContext.get().partitionId() << 33

        def batch_of(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            found = []
            for sequence in sequences:
                offset = 0
                for x in sequence:
                    n = len(x.ids)
                    found.append((x.doc_id, x.start, n, x.ids.tobytes(), x.doc_tokens, sequence_id, offset))
                    offset += n
                sequence_id += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*found, strict=True) if found else [[]] * 7
            return pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=names)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = table.encode(part.column("text").fill_null("").to_pylist())
                ready: list[list[Piece]] = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    ready.extend(packer.add(doc_id, np.frombuffer(ids + end, "<u4")))
                yield batch_of(ready)
        yield batch_of(list(packer.finish()))

    return docs.select("doc_id", "text").mapInArrow(rows, _ROW)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens, with a checksum for each piece."""
    return packed_pieces(documents(spark, folder), tokenizers).drop("ids")


def packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents with their token ids and a checksum of them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path).select(
        "doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
