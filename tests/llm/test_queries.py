"""The corpus queries and the pipeline over a small folder of tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from churnlens.llm import bpe, queries

WORDS = "sun moon river stone é tree cloud wind field road bird leaf snow rain hill lake".split()
COLUMNS = {
    "near_duplicate_groups": "doc_id fingerprint component_id",
    "packed_pieces": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "repeated_passages": "doc_id n_bytes n_removed n_spans kept_sha256",
    "shuffled_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "page_texts": "page_id url text n_chars",
    "url_verdicts": "page_id host path rule verdict",
    "document_quality": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "exact_duplicates": "doc_id keep_id group_size kept text_sha256",
    "toxicity_scores": "doc_id held_out score predicted",
    "token_digests": "doc_id n_tokens ids_sha256 decoded_sha256",
    "line_quality_scores": "doc_id held_out score predicted",
}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    found = [" ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(rng.randrange(60, 400))) for _ in range(40)]
    found += [found[0], found[1], None, "", " it's\n\n12 ", found[2] + " end", "word " * 5000]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(30)], "doc_id long, quality int, toxic int"),
        "pages": ([(i, f"https://a{i}.{'com/de' if i % 2 else 'org'}/{i}", f"<article><p>{t}</p></article>") for i, t in enumerate(WORDS)]
                  + [(90, None, None), (91, "no address", "")], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_per_input_row(spark, folder, texts, name):
    found = getattr(queries, name)(spark, folder)
    assert found.columns[:len(COLUMNS[name].split())] == COLUMNS[name].split()
    keys = [r[0] for r in found.select(found.columns[0]).collect()]
    expected = [*range(len(WORDS)), 90, 91] if found.columns[0] == "page_id" else [*texts]
    assert sorted(set(keys) if name == "packed_pieces" else keys) == expected


def test_pieces_hold_the_ids_of_the_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    covered = dict.fromkeys(texts, 0)
    for r in queries.packed_pieces(spark, folder).orderBy("doc_id", "start").collect():
        assert r["start"] == covered[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        covered[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())
    assert covered == {i: len(x) for i, x in ids.items()}


def test_digests_are_those_of_tiktoken(spark, folder, texts):
    ranks = bpe.load_ranks(bpe.default_vocabulary("byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in queries.token_digests(spark, folder).collect():
        ids = np.array(other.encode_ordinary(texts[r["doc_id"]] or ""), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_pipeline_packs_what_every_stage_keeps(spark, folder, texts):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    copies, short, repetitive = {40, 41}, {42, 43, 44}, {46}
    assert packed.isdisjoint(copies | short | repetitive) and packed >= set(range(3, 40)) | {0, 1}
