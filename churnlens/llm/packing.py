"""Pack tokenised documents into sequences of fixed length.

Each partition keeps a fixed number of open windows. A piece of a document
goes where it leaves the least room; if it fits nowhere, the fullest window is
emitted and a new one opened. The windows still open at the end of the
partitions are merged in groups by the same rule.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.llm import bpe
from churnlens.llm.frames import arrow_rows, cut_lineage

OPEN_WINDOWS = 64
MERGED_PARTITIONS = 64
BATCH_ROWS = 500


class OpenWindows:
    """A bounded set of windows that are being filled."""

    def __init__(self, length: int, first_id: int, most: int = OPEN_WINDOWS):
        self.length, self.next_id, self.most = length, first_id, most
        self.rooms: list[tuple[int, int]] = []  # free tokens and window, by free tokens

    def place(self, size: int) -> tuple[int, int]:
        """Window and offset for a piece of ``size`` tokens."""
        i = bisect_left(self.rooms, (size, -1))
        if i < len(self.rooms):
            free, window = self.rooms.pop(i)
        else:
            if len(self.rooms) >= self.most:
                self.rooms.pop(0)  # the fullest is done
            free, window = self.length, self.next_id
            self.next_id += 1
        if free > size:
            insort(self.rooms, (free - size, window))
        return window, self.length - free


def cut(tokens: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and size of a document's pieces: full sequences, then the rest."""
    for start in range(0, tokens, length):
        yield start, min(length, tokens - start)


def pack(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id", length: int = 2048,
         end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    A document is its token ids and ``end_id``; a null text counts as empty, so
    it is that one id. ``sequence_id`` and ``offset`` say where a piece lies;
    ``token_ids`` holds its ids as little-endian unsigned 32-bit integers and is
    left out without ``with_ids``. Other input columns are not returned.
    """
    spark = docs.sparkSession
    ranks = bpe.SparkRanks(spark, vocabulary)
    schema = (StructType().add("doc_id", docs.schema[doc_id].dataType).add("start", "long").add("length", "long")
              .add("ids_crc32", "long").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
              .add("open", "boolean").add("partition", "long"))
    if with_ids:
        schema = schema.add("token_ids", "binary")
    names = schema.names

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.coder(ranks)
        partition = TaskContext.get().partitionId()
        windows = OpenWindows(length, partition << 32)
        last = None
        waiting: dict[int, list] = {}

        def rows(closed: list, still_open: bool) -> pa.RecordBatch:
            columns = list(zip(*(row[:7] + (still_open, partition) + row[7:] for row in closed)))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, last)], names=names)

        for batch in batches:
            kind = batch.schema.field(0).type
            last = [pa.field(n, t) for n, t in zip(names, [kind, *[pa.int64()] * 6, pa.bool_(), pa.int64(), pa.binary()])]
            done: list = []
            ids_of = coder.encode([t or "" for t in batch.column(1).to_pylist()])
            for doc, ids in zip(batch.column(0).to_pylist(), ids_of):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start, size in cut(len(ids), length):
                    window, offset = windows.place(size)
                    data = ids[start:start + size].tobytes()
                    row = (doc, start, size, zlib.crc32(data), len(ids), window, offset, *([data] if with_ids else []))
                    waiting.setdefault(window, []).append(row)
            still = {window for _, window in windows.rooms}
            for window in [w for w in waiting if w not in still]:
                done += waiting.pop(window)
            if done:
                yield rows(done, False)
        if waiting:
            yield rows([row for part in waiting.values() for row in part], True)

    # Small batches, so that only a few documents are in memory at a time.
    with arrow_rows(spark, BATCH_ROWS):
        filled = cut_lineage(docs.select(F.col(doc_id), F.col(text)).mapInArrow(fill, schema))

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")])
        windows = OpenWindows(length, ((1 << 30) + key[0].as_py()) << 32, most=table.num_rows)
        places = [windows.place(size) for size in table["length"].to_pylist()]
        for name, values in zip(("sequence_id", "offset"), zip(*places)):
            table = table.set_column(table.column_names.index(name), name, pa.array(values, pa.int64()))
        return table.select(names)

    merged = (filled.where("open").groupBy(F.floor(F.col("partition") / MERGED_PARTITIONS).alias("__group"))
              .applyInArrow(merge, schema))
    return filled.where("not open").unionByName(merged).drop("open", "partition")
