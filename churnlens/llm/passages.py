"""Remove passages that earlier documents already have, byte for byte.

A byte goes if a string of ``length`` bytes covers it that also starts in a
document with a smaller identifier. Equal strings have the same least gram
(the 24-byte substring with the smallest hash) at the same place, so the
strings, taken as suffixes of the texts cut at ``length``, fall into buckets by
their least gram and one bucket is sorted at a time:

1. Every text reports the hashes of its least grams; those that only one text
   has are done, which leaves about a fifth of them.
2. Successive strings with one least gram form a run. The runs with shared
   grams go to their buckets, with the bytes they cover.
3. In a bucket, equal strings are brought together by sorting fingerprints and
   compared in full with the one of the smallest identifier.

Copies within one batch are settled on the spot and send one run on, so a
passage that very many documents share reaches its bucket once per batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

GRAM = 24
BATCH_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 22
PLACE_BITS = np.uint64(24)
LAST = 2**63 - 1  # stands for a missing identifier, which counts as the greatest


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    hashes = (a[:len(b)] * np.uint64(0xD6E8FEB86659FD93) + b) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes


class Strings:
    """Hashes of the substrings of ``data`` at every position."""

    def __init__(self, data: np.ndarray):
        one = data.astype(np.uint64) + np.uint64(1)
        two = _mix(one, one[1:])
        four = _mix(two, two[2:])
        self.eight = _mix(four, four[4:])
        self.sixteen = _mix(self.eight, self.eight[8:])

    def grams(self) -> np.ndarray:
        return _mix(self.sixteen, self.eight[16:])

    def full(self, length: int) -> np.ndarray:
        """Hashes of substrings of ``length`` bytes (32 to 64)."""
        half = _mix(self.sixteen, self.sixteen[16:])
        return _mix(half, half[length - 32:])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _segments(texts: Iterable[str | None], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (row, offset, bytes); long texts are cut into overlapping parts."""
    group, size = [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode()
        for offset in range(0, max(0, len(data) - length + 1), SEGMENT_BYTES):
            part = data[offset:offset + SEGMENT_BYTES + length - 1]
            group.append((row, offset, part))
            size += len(part)
            if size > BATCH_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


class Runs:
    """Runs of strings with one least gram, over a group of segments."""

    def __init__(self, group: list[tuple[int, int, bytes]], length: int):
        sizes = np.array([len(part) for _, _, part in group])
        self.data = np.frombuffer(b"".join(part for _, _, part in group), np.uint8)
        self.strings = Strings(self.data)
        grams = self.strings.grams()
        keys = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, length - GRAM + 1
        while span < width:
            step = min(span, width - span)
            keys = np.minimum(keys[:len(keys) - step], keys[step:])
            span += step
        ends = np.cumsum(sizes)
        valid = np.ones(len(keys), bool)
        valid[_ranges(ends[:-1] - length + 1, np.full(len(ends) - 1, length - 1))] = False
        new = valid.copy()
        new[1:] &= (keys[1:] != keys[:-1]) | ~valid[:-1]
        self.first = np.flatnonzero(new)
        stop = np.flatnonzero(new | ~valid)
        following = np.searchsorted(stop, self.first, side="right")
        self.count = np.append(stop, len(keys))[following] - self.first
        self.gram = grams[keys[self.first] & np.uint64((1 << 24) - 1)]
        segment = np.searchsorted(ends, self.first, side="right")
        self.row = np.array([row for row, _, _ in group])[segment]
        self.start = self.first - (ends - sizes)[segment] + np.array([offset for _, offset, _ in group])[segment]


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(bucket[part[0]]), part


def _bucket_of(gram: np.ndarray, buckets: int) -> np.ndarray:
    return ((gram >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _repeated(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a value that several owners share, and the first of each value."""
    order = np.lexsort((owners, values))
    value, owner = values[order], owners[order]
    first = np.append(True, value[1:] != value[:-1])[:len(value)]
    start = np.flatnonzero(first)
    last = np.append(start[1:], len(value)) - 1
    several = np.repeat(owner[start] != owner[last], last - start + 1) if len(start) else first
    shared, leads = np.zeros(len(values), bool), np.zeros(len(values), bool)
    shared[order], leads[order] = several, first
    return shared, leads


def _shared_grams(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``__key`` of a text and the grams (``shared``) that other texts have too; ``docs`` has key and text."""
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for group in _segments(batch.column(1).to_pylist(), length):
                runs = Runs(group, length)
                bucket, gram = _bucket_of(runs.gram, buckets), runs.gram & np.uint64(0xFFFFFFFF)
                shared, leads = _repeated(runs.gram, runs.row)
                rows = []
                for b, part in [*_by_bucket(np.where(~shared | leads, bucket, -1)),
                                *_by_bucket(np.where(shared, -2 - (runs.row + number) % buckets, -1))]:
                    if b == -1:
                        continue
                    part = part[np.argsort(runs.row[part], kind="stable")]
                    row, count = np.unique(runs.row[part], return_counts=True)
                    sent = gram[part].astype("<u4") if b >= 0 else gram[part] | bucket[part].astype(np.uint64) << np.uint64(32)
                    rows.append((b, keys[row].tobytes(), count.astype("<u4").tobytes(), sent.tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 3])],
                        names=["bucket", "keys", "counts", "grams"])

    def share(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys, counts, grams = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in
                               (("keys", "<i8"), ("counts", "<u4"), ("grams", "<u4" if bucket >= 0 else "<u8")))
        owner = np.repeat(keys, counts)
        if bucket >= 0:
            shared, _ = _repeated(grams, owner)
            owner, grams = owner[shared], grams[shared].astype(np.uint64) | np.uint64(bucket << 32)
        return pa.table({"__key": owner, "shared": grams.astype(np.int64)})

    found = (docs.mapInArrow(report, "bucket long, keys binary, counts binary, grams binary")
             .groupBy("bucket").applyInArrow(share, "__key long, shared long"))
    return found.groupBy("__key").agg(F.collect_list("shared").alias("shared"))


def _removed_runs(docs: DataFrame, length: int, gram_buckets: int, buckets: int) -> DataFrame:
    """Byte ranges to remove: ``__key``, ``begin`` and ``end``.

    ``docs`` begins with key, order, text and the shared grams of the text.
    """
    names = ["bucket", "keys", "orders", "starts", "counts", "data"]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            keys, orders = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            shared = batch.column(3)
            grams, ends = shared.values.to_numpy(), shared.offsets.to_numpy()
            for group in _segments(batch.column(2).to_pylist(), length):
                runs = Runs(group, length)
                marked = _bucket_of(runs.gram, gram_buckets).astype(np.uint64) << np.uint64(32)
                wanted = grams[ends[group[0][0]]:ends[group[-1][0] + 1]].astype(np.uint64)
                some = np.flatnonzero(np.isin(runs.gram & np.uint64(0xFFFFFFFF) | marked, wanted))
                if not len(some):
                    continue
                first, count, order = runs.first[some], runs.count[some], orders[runs.row[some]]
                full = runs.strings.full(length)
                # The first and the last string of a run cover all its bytes.
                content = _mix(full[first], full[first + count - 1]) + count.astype(np.uint64)
                _, leader, same = np.unique(content, return_index=True, return_inverse=True)
                least = np.full(len(leader), LAST)
                np.minimum.at(least, same, order)
                settled = order > least[same]
                rows = []
                for b, part in _by_bucket(np.where(settled, -1 - number % buckets, _bucket_of(runs.gram[some], buckets))):
                    data = runs.data[_ranges(first[part], count[part] + length - 1)] if b >= 0 else b""
                    rows.append((b, keys[runs.row[some[part]]].tobytes(), order[part].tobytes(),
                                 runs.start[some[part]].astype("<i8").tobytes(), count[part].astype("<u1").tobytes(),
                                 pa.compress(data, "zstd", asbytes=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 5])], names=names)

    def compare(table: pa.Table) -> pa.Table:
        keys, orders, starts, counts = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in zip(names[1:], ("<i8", "<i8", "<i8", "<u1")))
        counts = counts.astype(np.int64)
        if table["bucket"][0].as_py() < 0:
            return pa.table({"__key": keys, "begin": starts, "end": starts + counts + length - 1})
        sent = [sum(c) + len(c) * (length - 1) for c in table["counts"].to_pylist()]
        data = np.frombuffer(b"".join(pa.decompress(part, size, "zstd", asbytes=True)
                                      for part, size in zip(table["data"].to_pylist(), sent)), np.uint8)
        sizes = counts + length - 1
        offsets = np.cumsum(sizes) - sizes
        by_order = np.argsort(orders, kind="stable")
        place = _ranges(offsets[by_order], counts[by_order])
        record = np.repeat(by_order, counts[by_order])
        full = Strings(data).full(length)[place]
        order = np.argsort(full, kind="stable")  # the smallest identifier leads its group
        first = np.append(True, full[order[1:]] != full[order[:-1]])
        leader = np.empty(len(order), np.int64)
        leader[order] = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
        later = np.flatnonzero(orders[record] > orders[record[leader]])
        word = data.astype(np.uint64)
        for width in (1, 2, 4):
            word = word[:-width] | word[width:] << np.uint64(8 * width)
        equal = np.ones(len(later), bool)
        for k in (*range(0, length - 8, 8), length - 8):
            equal &= word[place[later] + k] == word[place[leader[later]] + k]
        later = later[equal]
        begins = np.append(True, (np.diff(later) > 1) | (np.diff(record[later]) != 0))[:len(later)]
        begin = np.flatnonzero(begins)
        a, z = later[begin], later[np.append(begin[1:], len(later))[:len(begin)] - 1]
        at = starts[record[a]] + place[a] - offsets[record[a]]
        return pa.table({"__key": keys[record[a]], "begin": at, "end": at + z - a + length})

    return (docs.mapInArrow(send, ", ".join(["bucket long", *(f"{name} binary" for name in names[1:])]))
            .groupBy("bucket").applyInArrow(compare, "__key long, begin long, end long"))


def _cut_out(text: Column | str, ranges: Column | str, as_text: bool) -> Column:
    """What is left of a text without the byte ranges, and how much went."""
    kind, arrow_kind = (StringType(), pa.string()) if as_text else (BinaryType(), pa.binary())

    @F.arrow_udf(StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType())
                 .add("kept", kind))
    def cut(texts: pa.Array, removals: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(texts.to_pylist(), removals.to_pylist()):
            data = (text or "").encode()
            kept, at, spans = [], 0, 0
            end = -1
            for begin, stop in sorted((r["begin"], r["end"]) for r in removed or ()):
                if begin > end:
                    kept.append(data[at:begin])
                    spans += 1
                end = max(end, stop)
                at = end
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": spans,
                         "kept": left.decode("utf-8", "ignore") if as_text else left})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept", arrow_kind)]))

    # Otherwise a filter on the result would run the function a second time, in another Python process.
    return cut.asNondeterministic()(text, ranges)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 50,
                   bucket_bytes: int = 4 << 20, as_text: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes).

    A null text is empty; texts shorter than ``length`` keep all bytes. Rows
    with equal identifiers do not count as earlier than each other, and a null
    identifier counts as the greatest. ``length`` is 33 to 64 bytes. A bucket
    takes the strings of about ``bucket_bytes`` of text. With ``as_text``,
    ``kept`` is a string without characters of which only a part is left. Input
    columns named like a result are replaced.
    """
    docs = docs.drop(*(c for c in ("n_bytes", "n_removed", "n_spans", "kept") if c not in (text, doc_id)))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    gram_buckets = math.ceil(buckets / 8)  # hashes take less room than texts
    # Both joins below take the same columns of the same rows, so Spark shuffles the texts once.
    rows = docs.withColumn("__key", F.xxhash64(doc_id, text))
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("__order")
    shared = _shared_grams(rows.select("__key", text), length, gram_buckets)
    keyed = rows.join(shared, "__key", "left").select(
        "__key", order, F.when(F.col("shared").isNotNull(), F.col(text)), "shared", *docs.columns)
    removed = (_removed_runs(keyed, length, gram_buckets, buckets).groupBy("__key")
               .agg(F.collect_list(F.struct("begin", "end")).alias("__ranges")))
    return (rows.join(removed, "__key", "left").withColumn("__cut", _cut_out(text, "__ranges", as_text))
            .select(*docs.columns, "__cut.*"))
