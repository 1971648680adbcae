"""The BPE coder gives the ids of the tiktoken and tokenizers libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from churnlens.llm import bpe

PIECES = ["'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "é", "日本",
          "😀", "12", "²", "Ⅷ", "!", "?", "_", "a", "the", "　", "́", "'S", "<|endoftext|>", "​"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_vocabulary("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    mixed = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(3000)]
    return [*mixed, "", " ", "'s", "a" * 5000, "ab" * 3000 + "x", "the " * 2000]


def test_same_ids_as_tiktoken_and_back(vocabulary, texts):
    ranks = bpe.load_ranks(vocabulary)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = bpe.ByteBpe(ranks)
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_same_ids_as_tokenizers(vocabulary, texts):
    path = bpe.default_vocabulary("byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    other.encode_special_tokens = True
    coder = bpe.ByteBpe(bpe.load_ranks(path))
    expected = other.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in coder.encode(texts)] == [e.ids for e in expected]


def test_columns_with_nulls(spark, vocabulary):
    ranks = bpe.SparkRanks(spark, vocabulary)
    rows = spark.createDataFrame([(1, "two words"), (2, None), (3, "")], "id int, text string")
    ids = rows.select("id", bpe.encode("text", ranks).alias("ids"))
    found = {r["id"]: r for r in ids.select("id", "ids", bpe.decode("ids", ranks).alias("back")).collect()}
    assert bytes(found[1]["back"]) == b"two words" and len(np.frombuffer(found[1]["ids"], "<u4")) == 2
    assert bytes(found[2]["ids"]) == bytes(found[3]["back"]) == b""
    assert ids.where("id > 5").select(bpe.decode("ids", ranks)).count() == 0


def test_words_of_one_hash(vocabulary):
    """Two made-up words that any polynomial hash modulo 2**64 takes for one, in one text and in texts one after the other."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    coder = bpe.ByteBpe(bpe.load_ranks(vocabulary))
    for texts in ([f"{one} {other}"], [one], [other, one], [f"é {other}"]):
        assert [coder.decode(ids).decode() for ids in coder.encode(texts)] == texts


def test_long_text_in_parts(vocabulary):
    ranks = bpe.load_ranks(vocabulary)
    text = " ".join(["it's 12,5  é!", "\n\n x.", "word", "...  "] * 60_000)
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = bpe.ByteBpe(ranks)
    assert len(text) > 3 * bpe.CHARS_AT_ONCE and len([*bpe._parts(text)]) > 3
    before, ids, after = coder.encode(["a b", text, "c"])
    assert ids.tolist() == other.encode_ordinary(text) and coder.decode(before + 0) == b"a b" and coder.decode(after) == b"c"
