"""Token counts of a SentencePiece BPE model from a compiled finite-state transducer.

No piece of such a model joins the end of a word to the space after it, so the tokenizer
forgets everything at each run of spaces. As a transducer it returns to one state there,
and the step from one return to the next is annotated with the number of tokens it emits.
Steps are compiled when a text first takes them, by asking the model, and kept in a table
of fixed size. A count is then a sum of annotations.

A long text is cut into chunks at any byte. The state map of a chunk is what it does from
either entry state: the bytes before its first return, the tokens between, and the bytes
after its last return. Maps compose associatively, so the counts of a text's chunks are
scanned in pairs, in parallel if need be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import prefix_hashes, runs, span_hashes, text_buffers

TABLE_BITS = 21
CHUNK_BYTES = 4 << 20
_SPACE_MARK = "▁".encode()


class ChunkMap(NamedTuple):
    """``head`` and ``tail`` are open at the chunk's ends; without a return all is in ``head``."""
    head: bytes
    tokens: int
    tail: bytes | None


class Transducer:
    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that run across spaces")
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.emits = np.zeros(1 << TABLE_BITS, np.int64)

    def ask(self, steps: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self.model.encode(steps, num_threads=1)), np.int64, len(steps))

    def emitted(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each step [start, end) of ``data``, compiling those not in the table."""
        steps, inverse = np.unique(span_hashes(prefix_hashes(data), start, end), return_inverse=True)
        first = np.empty(len(steps), np.int64)
        first[inverse] = np.arange(len(start))
        slot = (steps >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        count = self.emits[slot]
        new = np.flatnonzero(self.keys[slot] != steps)
        if len(new):
            raw = data.tobytes()
            at = first[new]
            count[new] = self.ask([raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            self.keys[slot[new]], self.emits[slot[new]] = steps[new], count[new]
        return count[inverse]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Token counts of whole texts. The model puts one space before each text."""
        space = data == 32
        opens = np.zeros(len(data) + 1, bool)
        opens[:-1] = space
        opens[1:-1] &= ~space[:-1]
        opens[offsets] = True
        start = np.flatnonzero(opens[:-1])
        leading = np.zeros(len(data) + 1, bool)
        leading[offsets] = True
        end = np.append(start[1:], len(data))
        start = start + ~leading[start]  # a later step's first space is the one that the model adds
        tokens = self.emitted(data, start, end)
        tokens[start == end] = 1  # a single space at the end of a text
        total = np.concatenate([[0], np.cumsum(tokens)])
        places = np.searchsorted(np.flatnonzero(opens[:-1]), offsets)
        return np.diff(total[places])

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        """The chunk's returns are its spaces that follow another character."""
        data = np.frombuffer(chunk, np.uint8)
        back = np.flatnonzero((data[1:] == 32) & (data[:-1] != 32)) + 1
        if not len(back):
            return ChunkMap(chunk, 0, None)
        inner = self.emitted(data, back[:-1] + 1, back[1:]).sum() if len(back) > 1 else 0
        return ChunkMap(chunk[:back[0]], int(inner), chunk[back[-1]:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            joined = self.chunk_map(a.head + b.head)
            if b.tail is None:
                return joined
            if joined.tail is None:
                return ChunkMap(joined.head, b.tokens, b.tail)
            return ChunkMap(joined.head, joined.tokens + self.step(joined.tail) + b.tokens, b.tail)
        middle = self.chunk_map(a.tail + b.head)  # starts at a return
        steps = [middle.head] if middle.tail is None else [middle.head, middle.tail]
        if b.tail is None:
            closed = self.step(steps[0]) if len(steps) > 1 else 0
            return ChunkMap(a.head, a.tokens + closed + middle.tokens, steps[-1])
        return ChunkMap(a.head, a.tokens + sum(map(self.step, steps)) + middle.tokens + b.tokens, b.tail)

    def step(self, span: bytes) -> int:
        return int(self.ask([span[1:].decode()])[0]) if len(span) > 1 else 1

    def long_count(self, text: bytes, size: int = CHUNK_BYTES) -> int:
        """Token count of one text by composing the maps of its chunks in pairs."""
        maps = [self.chunk_map(text[i:i + size]) for i in range(0, len(text), size)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2:]
        head, tokens, tail = maps[0]
        return int(self.ask([head.decode()])[0]) + tokens + (0 if tail is None else self.step(tail))


@lru_cache(maxsize=2)
def _transducer(path: str) -> Transducer:
    return Transducer(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (id_col, n_bytes, n_tokens, over_limit) per row of ``docs``.

    ``model`` is the path of a SentencePiece BPE file that every worker can open. Counts
    are those of its library for whole texts, without begin or end tokens. A null text is an
    empty one and has none. Other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(model)
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            tokens = np.zeros(batch.num_rows, np.int64)
            for start, end, part, at in runs(data, offsets):
                raw = part.tobytes()
                if _SPACE_MARK in raw:  # the model's own sign for a space: no returns to rely on
                    tokens[start:end] = machine.ask([raw[a:b].decode() for a, b in zip(at[:-1], at[1:])])
                elif len(raw) > CHUNK_BYTES:
                    tokens[start] = machine.long_count(raw)
                elif len(raw):
                    tokens[start:end] = machine.counts(part, at)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(offsets)), pa.array(tokens)],
                                             ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
