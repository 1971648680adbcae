"""Byte-level BPE encoding and decoding with numpy.

Texts are split into words by character class, words are looked up by a 64-bit
hash, and words not met before are merged together in padded matrices, one per
length bucket. The ids found are checked against the text's bytes, so two words
of one hash cannot stand for each other: in such a text every word is merged
anew. In each round every row merges its leftmost pair of minimum
rank, and finished rows leave the matrix. Words longer than the widest matrix
use a heap that merges in the same order.

Token ids travel as binary columns of little-endian unsigned 32-bit integers,
so Spark can hash, measure and store them without a copy per id.

A null or empty text has no ids; unknown ids cannot be decoded and raise.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of the vocabularies: contractions, then runs of letters,
# numbers or other signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, OTHER, SPACE = range(4)
NO_RANK = np.int32(2**31 - 1)
WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128)
CHARS_AT_ONCE = 1 << 18
CACHED_WORDS = 1 << 17
# A word ends before a blank, whatever follows.
WORD_END = re.compile("[0-9A-Za-z.,](?= )")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` or a tokenizers ``.json`` file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Such files write each byte as a printable character: printable Latin-1
    # stands for itself, the others follow from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {token["content"] for token in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in special}


def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, label in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for run in regex.finditer(pattern, every):
            a, b = ord(run[0][0]), ord(run[0][-1])
            classes[a:b + 1] = label
    classes[0xD800:0xE000] = OTHER
    # Code points with the Unicode property White_Space.
    white = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    classes[white] = SPACE
    return classes


class PairTable:
    """Open-addressing hash table from a pair of ids to the id of their merger."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(10, int(len(left) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NO_RANK, np.int32)
        keys = left.astype(np.int64) << 32 | right
        todo, slots = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.keys[slots[todo]] == -1
            self.keys[slots[todo[free]]] = keys[todo[free]]
            won = self.keys[slots[todo]] == keys[todo]
            self.values[slots[todo[won]]] = merged[todo[won]]
            todo = todo[~won]
            slots[todo] = (slots[todo] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found, out = self.keys[slots], self.values[slots]
        todo = np.flatnonzero((found != keys) & (found != -1))
        out[found != keys] = NO_RANK
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self.mask
            found = self.keys[slots[todo]]
            hit = found == keys[todo]
            out[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (found != -1)]
        return out


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that are split into words as the whole is."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE and (cut := WORD_END.search(text, start + CHARS_AT_ONCE)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        pairs = [(ranks[t[:i]], ranks[t[i:]], ranks[t]) for t in tokens for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ((), (), ())))
        self.pairs = PairTable(left, right, merged.astype(np.int32))
        self.ranks = ranks
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.token_length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_length[rank] = len(token)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.classes = _character_classes()
        base = 0x5851F42D4C957F2D
        self.powers = np.cumprod(np.full(CHARS_AT_ONCE, base, np.uint64)) * np.uint64(1)
        self.inverse = np.cumprod(np.full(CHARS_AT_ONCE, pow(base, -1, 2**64), np.uint64))
        self._forget()

    def _forget(self) -> None:
        self.words: dict[int, int] = {}
        self.word_ids = np.zeros(1 << 16, np.int32)
        self.word_start = np.zeros(1, np.int64)

    # -- splitting -----------------------------------------------------------

    def _word_starts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Positions at which words begin; ``first`` marks the first character of each text."""
        kind = self.classes[points]
        white = kind == SPACE
        before, after = np.empty_like(kind), np.empty_like(kind)
        before[0], before[1:] = 255, kind[:-1]
        before[first] = 255
        after[-1], after[:-1] = 255, kind[1:]
        after[:-1][first[1:]] = 255
        blank_before = np.zeros(len(points), bool)
        blank_before[1:] = points[:-1] == 32
        blank_before[first] = False
        starts = np.where(white, (before != SPACE) | ((after != SPACE) & (after != 255)),
                          (before != kind) & ~blank_before)
        quotes = np.flatnonzero((points == 39) & starts & (after == LETTER))
        if len(quotes):
            text_end = np.append(np.flatnonzero(first), len(points))
            room = text_end[np.searchsorted(text_end, quotes, side="right")] - quotes
            padded = np.append(points, (0, 0, 0))
            one, two = padded[quotes + 1], padded[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = (room > 2) & (((two == ord("e")) & np.isin(one, [ord("r"), ord("v")]))
                                 | ((one == ord("l")) & (two == ord("l"))))
            size = np.where(short, 2, np.where(long, 3, 0))
            hit = size > 0
            starts[quotes[hit] + 1] = False
            nxt = (quotes + size)[hit & (size < room)]
            starts[nxt] = True
        return np.flatnonzero(starts)

    # -- merging -------------------------------------------------------------

    def _merge_matrix(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of ``ids`` (padded with -1) as far as it goes."""
        done, size = ids.copy(), lengths.copy()
        rows, columns = np.arange(len(ids)), np.arange(ids.shape[1])
        ranks = np.full(ids.shape, NO_RANK, np.int32)
        inside = columns[1:] < lengths[:, None]
        ranks[:, :-1][inside] = self.pairs(ids[:, :-1][inside], ids[:, 1:][inside])
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            rank = ranks[line, at]
            going = rank != NO_RANK
            if not going.all():
                stop = ~going
                done[rows[stop], :ids.shape[1]] = ids[stop]
                size[rows[stop]] = lengths[stop]
                rows, ids, ranks, lengths, at, rank = (
                    x[going] for x in (rows, ids, ranks, lengths, at, rank))
                line = np.arange(len(rows))
                if not len(rows):
                    break
                width = lengths.max()
                ids, ranks = ids[:, :width], ranks[:, :width]
            moved = np.arange(ids.shape[1] - 1) > at[:, None]
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            ids[line, at] = rank
            lengths = lengths - 1
            ids[line, lengths] = -1
            ranks[line, lengths - 1] = NO_RANK
            ranks[line, lengths] = NO_RANK
            has = at + 1 < lengths
            ranks[line[has], at[has]] = self.pairs(ids[line[has], at[has]], ids[line[has], at[has] + 1])
            has = at > 0
            ranks[line[has], at[has] - 1] = self.pairs(ids[line[has], at[has] - 1], ids[line[has], at[has]])
        return done, size

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long word, in ``n log n`` steps."""
        right = [*range(1, len(ids)), -1]
        left = [*range(-1, len(ids) - 1)]
        token_of, rank_of = self.token_of, self.ranks.get
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                if (r := rank_of(token_of[ids[i]] + token_of[ids[i + 1]])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = rank, -1
            right[i] = right[j]
            if right[j] >= 0:
                left[right[j]] = i
            for k in (left[i], i):
                if k < 0 or right[k] < 0:
                    continue
                if (r := rank_of(token_of[ids[k]] + token_of[ids[right[k]]])) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[right[k]]))
        return [x for x in ids if x >= 0]

    def _merge_words(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``start``, one after the other, and their counts."""
        counts = np.zeros(len(start), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for width in WIDTHS:
            some = np.flatnonzero((length > low) & (length <= width))
            low = width
            for part in np.array_split(some, max(1, len(some) * width // (1 << 20))):
                if not len(part):
                    continue
                columns = np.arange(width)
                inside = columns < length[part, None]
                ids = np.where(inside, self.byte_ids[data[np.minimum(start[part, None] + columns, len(data) - 1)]], -1)
                ids, counts[part] = self._merge_matrix(ids.astype(np.int32), length[part].copy())
                found.append((part, ids[columns < counts[part][:, None]]))
        for word in np.flatnonzero(length > WIDTHS[-1]):
            ids = self._merge_long(self.byte_ids[data[start[word]:start[word] + length[word]]].tolist())
            counts[word] = len(ids)
            found.append((np.array([word]), np.array(ids, np.int32)))
        begin = np.cumsum(counts) - counts
        flat = np.empty(counts.sum(), np.int32)
        for part, ids in found:
            flat[_ranges(begin[part], counts[part])] = ids
        return flat, counts

    # -- encoding ------------------------------------------------------------

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; long texts are encoded in parts."""
        group, chars = [], 0
        for text in texts:
            if group and chars + len(text) > CHARS_AT_ONCE:
                yield from self._encode_group(group)
                group, chars = [], 0
            if len(text) > 2 * CHARS_AT_ONCE:
                yield np.concatenate([self._encode_group([part])[0] for part in _parts(text)])
                continue
            group.append(text)
            chars += len(text)
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        sizes = np.array([len(t) for t in texts])
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, np.uint32)] * len(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        text_start = np.cumsum(sizes) - sizes
        first = np.zeros(len(points), bool)
        first[text_start[sizes > 0]] = True
        start = self._word_starts(points, first)
        end = np.append(start[1:], len(points))
        hashes = self._hash(points, start, end)
        _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(data) == len(points):
            offset = np.arange(len(points) + 1)
        else:
            width = np.ones(len(points) + 1, np.int64)
            width[1:] += (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
            width[0] = 0
            offset = np.cumsum(width)
        byte_start, byte_length = offset[start[sample]], (offset[end] - offset[start])[sample]
        word = self._look_up(hashes[sample].tolist(), data, byte_start, byte_length)[which]
        counts = self.word_start[word + 1] - self.word_start[word]
        ids = self.word_ids[_ranges(self.word_start[word], counts)].astype("<u4")
        before = np.append(0, np.cumsum(counts))
        words_end = np.append(0, np.cumsum(self.token_length[ids]))[before[1:]]
        if not (np.array_equal(words_end, offset[end]) and self.decode(ids) == data.tobytes()):
            ids, counts = self._merge_words(data, offset[start], offset[end] - offset[start])
            ids, before = ids.astype("<u4"), np.append(0, np.cumsum(counts))
        cuts = before[np.searchsorted(start, np.append(text_start, len(points)))]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _hash(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of every word, from running sums over the characters."""
        if len(points) > len(self.powers):  # one very long text
            base = 0x5851F42D4C957F2D
            self.powers = np.cumprod(np.full(len(points), base, np.uint64))
            self.inverse = np.cumprod(np.full(len(points), pow(base, -1, 2**64), np.uint64))
        value = (points + np.uint64(0x632BE5AB)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        value *= self.powers[:len(points)]
        total = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(value, out=total[1:])
        hashes = (total[end] - total[start]) * self.inverse[start]
        hashes ^= hashes >> np.uint64(32)
        return hashes * np.uint64(0xD6E8FEB86659FD93) + (end - start).astype(np.uint64)

    def _look_up(self, hashes: list[int], data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Numbers of the words, after merging those that are new."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        known = self.words
        word = np.fromiter((known.get(h, -1) for h in hashes), np.int64, len(hashes))
        new = np.flatnonzero(word < 0)
        if len(new):
            ids, counts = self._merge_words(data, start[new], length[new])
            used = self.word_start[-1]
            if used + len(ids) > len(self.word_ids):
                self.word_ids = np.append(self.word_ids[:used], np.zeros(used + 2 * len(ids), np.int32))
            self.word_ids[used:used + len(ids)] = ids
            word[new] = np.arange(len(new)) + len(self.word_start) - 1
            self.word_start = np.append(self.word_start, used + np.cumsum(counts))
            known.update(zip((hashes[i] for i in new.tolist()), word[new].tolist()))
        return word

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that the ids stand for."""
        return self.token_bytes[_ranges(self.token_start[ids], self.token_length[ids])].tobytes()


_coders: dict[int, ByteBpe] = {}


def coder(ranks) -> ByteBpe:
    """This process's coder for broadcast ranks, built on first use."""
    if ranks.id not in _coders:
        _coders.clear()
        _coders[ranks.id] = ByteBpe(ranks.value)
    return _coders[ranks.id]


class SparkRanks:
    """Ranks of one vocabulary file, read on the driver and sent to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        self._sent = spark.sparkContext.broadcast(load_ranks(path))
        self.id = hash((path, self._sent._jbroadcast.id()))

    @property
    def value(self) -> dict[bytes, int]:
        return self._sent.value

    def __getstate__(self):
        return self._sent, self.id

    def __setstate__(self, state):
        self._sent, self.id = state


def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(text: Column | str, ranks: SparkRanks) -> Column:
    """Token ids of a text column, as binary little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        bpe = coder(ranks)
        return pa.array((ids.tobytes() for ids in bpe.encode([t or "" for t in texts.to_pylist()])), pa.binary())

    return encode_texts(text)


def decode(ids: Column | str, ranks: SparkRanks) -> Column:
    """Bytes of a column of token ids made by ``encode``; null ids give empty bytes."""
    @F.arrow_udf("binary")
    def decode_ids(column: pa.Array) -> pa.Array:
        bpe = coder(ranks)
        return pa.array((bpe.decode(np.frombuffer(x or b"", "<u4")) for x in column.to_pylist()), pa.binary())

    return decode_ids(ids)
