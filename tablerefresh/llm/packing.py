"""Pack tokenised documents into training sequences of a fixed capacity.

Harmonic packing: a piece whose length lies in ``(capacity / (k + 1),
capacity / k]`` belongs to class ``k``, and a sequence of class ``k`` holds
exactly ``k`` such pieces.  No search for space is needed, so every task fills
its own sequences in one pass, without a shuffle.  Documents may be cut, which
keeps padding low: a piece that would leave a gap is cut to the largest
``capacity // k`` that it fills.  What is left in unfinished sequences at the
end of a task is joined and cut at the capacity, so that a task pads one
unfinished sequence at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import token_ids

#: Pieces of at most a capacity divided by this are not cut further.
SMALL = 16
#: A piece stays whole if a sequence of its class then wastes no more than a capacity divided by this.
WASTE = 64
#: Bytes of token ids in a batch handed back to Spark.
BATCH_BYTES = 4 << 20


def cut_lengths(n: int, capacity: int) -> Iterator[int]:
    """Lengths of the pieces of a document of ``n`` tokens, in order."""
    for _ in range(n // capacity):
        yield capacity
    n %= capacity
    while n:
        k = capacity // n
        if n * SMALL <= capacity or (capacity - k * n) * WASTE <= capacity:
            yield n
            return
        piece = capacity // -(-capacity // n)  # the largest capacity // k that is at most n
        yield piece
        n -= piece


class Packer:
    """Fills the sequences of one task; ``add`` and ``finish`` return full ones.

    A piece is ``(doc_id, start, ids, doc_tokens)`` with the ids as bytes.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_id, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // 4, 0
        for n in cut_lengths(total, self.capacity):
            k = self.capacity // n
            self.open[k].append((doc_id, start, ids[4 * start:4 * (start + n)], total))
            start += n
            if len(self.open[k]) == k:
                yield self.open.pop(k)

    def finish(self) -> Iterator[list[tuple]]:
        sequence, room = [], self.capacity
        for k in sorted(self.open):
            for doc_id, start, ids, total in self.open[k]:
                while ids:
                    part, ids = ids[:4 * room], ids[4 * room:]
                    sequence.append((doc_id, start, part, total))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        yield sequence
                        sequence, room = [], self.capacity
        self.open.clear()
        if sequence:
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents with their place in sequences of ``capacity`` tokens.

    A document is the token ids of its text followed by ``end_id``; a NULL or
    empty text is ``end_id`` alone.  Returns one row per piece: the document's
    id, ``start`` (its tokens before the piece), ``length``, ``ids``
    (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps from 0).  Every token lies
    in exactly one piece.  Repeated rows are packed once each; other columns
    are ignored; an empty table gives no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    id_type = docs.schema[id_column].dataType
    schema = (f"id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")

    def pack(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = token_ids(tokenizer), Packer(capacity)
        end = end_id.to_bytes(4, "little")
        sequence_id = TaskContext.get().partitionId() << 33
        rows, size = [], 0

        def sequences() -> Iterator[list[tuple]]:
            for batch in found:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    yield from packer.add(doc_id.as_py(), encode(text.as_py() or "") + end)
            yield from packer.finish()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], arrow)

        for sequence in sequences():
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, len(ids) // 4, ids, total, sequence_id, offset))
                offset += len(ids) // 4
            sequence_id += 1
            size += 4 * offset
            if size >= BATCH_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    arrow = pa.schema([("id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()),
                       ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                       ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(pack, schema).withColumnRenamed("id", id_column))
