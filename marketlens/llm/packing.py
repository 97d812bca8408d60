"""Packing of documents into training sequences of a fixed number of tokens.

A document is its token ids and an end id. One longer than a sequence is cut into full
pieces; what is left over comes first, so only the first piece may be shorter. Full pieces
fill a sequence each. The others are dealt by hash to tasks of some ten thousand pieces,
which see the same mix of lengths, and each task packs its own best-fit decreasing: the
longest piece first, always into the open sequence with the least room that still takes it.
A segment tree over the remaining capacities finds that sequence in logarithmic time.
Every task can leave its last few sequences partly empty, one in some thousands.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace

PIECES_PER_TASK = 20_000
HELD_TOKENS = 1 << 20  # of whole documents, before their pieces are handed on

# Characters that the two libraries below class alike in every version.
_PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-ɏ]*")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """Token ids of a byte-level BPE file as ``tokenizers`` gives them.

    ``tiktoken`` merges the same vocabulary several times faster. It takes the texts of plain
    characters; any other text, and one that holds a special token's string, goes to ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken
        import tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = tokenizers.Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.full.get_added_tokens_decoder().items()}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in self.full.get_vocab(with_added_tokens=False).items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = list(special)

    def ids(self, text: str) -> list[int]:
        if _PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return self.fast.encode_ordinary(text)
        return self.full.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (id_col, piece, start, length, ids_crc32, ids).

    ``tokenizer`` is the path of a byte-level BPE file that every worker can open. ``start``
    counts the document's tokens before the piece; the checksum covers the ids as unsigned
    little-endian 32-bit numbers. A null text is an empty one: the end id alone.
    ``with_ids=False`` leaves the ids out.
    """
    schema = pa.schema([(id_col, pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).ids
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.array(encode(text.as_py() or "") + [end_id], "<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = ids[start:end]
                    rows.append((key, piece, start, len(own), zlib.crc32(own.tobytes()))
                                + (own.astype(np.int32),) * with_ids)
                held += len(ids)
                if held > HELD_TOKENS:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    kinds = f"{id_col} long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, kinds)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (sequence, room) with the least room of at least ``need``."""
        count, node = self.count, need + self.leaves
        while not count[node]:
            while node & 1:  # a right child: nothing to its right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each length; ``lengths`` must not increase."""
    tree, sequences, offsets, used = OpenSequences(capacity), [], [], 0
    for length in lengths:
        found = tree.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        tree.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with (sequence_id, offset): sequences of at most ``capacity`` tokens without gaps.

    ``pieces`` needs id_col, piece and length (1 to ``capacity``) and should be a stored
    table, as it is counted first. Repeated rows are packed as often as they occur.
    """
    short = pieces.where(F.col("length") < capacity)
    tasks = max(1, short.count() // PIECES_PER_TASK)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if own := list(batches):
            table = pa.Table.from_batches(own)
            sequences, offsets = best_fit(table["length"].to_pylist(), capacity)
            first = (TaskContext.get().partitionId() + 1) << 40
            table = table.append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first))
            yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = (short.repartition(tasks, id_col, "piece", "start")
              .sortWithinPartitions(F.desc("length"), id_col, "piece")
              .mapInArrow(place, f"{fields}, sequence_id long, offset long"))
    full = pieces.where(F.col("length") == capacity).select(
        "*", F.monotonically_increasing_id().alias("n"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full.select(*pieces.columns, (-1 - F.col("n")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut ``docs`` into pieces of tokens and pack these; see ``token_pieces`` and ``pack``."""
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.keep(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, with_ids))
    return pack(pieces, capacity, id_col)
