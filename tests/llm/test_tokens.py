"""Packing and token files, against plain encoding of whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinicmart.llm.packing import pack_documents, packed_windows
from clinicmart.llm.token_files import TokenFile, tokenized_corpus, write_token_files
from clinicmart.llm import tokens
from clinicmart.llm.tokens import WordTokenizer

ROWS = [
    (4, "The quick  brown fox.\n  Jumps 'tis over\tthe lazy dog 0 1 2 "), (1, None), (2, ""), (9, " "), (3, "été à la plage " * 900),
    (5, "same words again and again"), (6, "same words again and again"), (7, "a b  c\x1cd <|endoftext|> it's\0"), (8, "x" * 5000),
]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def whole(path, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_packing_uses_each_token_once(spark, folder):
    path = f"{folder}/byte_bpe_50k.json"
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("row", F.lit(1)).repartition(3)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, window=64).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for doc_id, text in ROWS:
        ids, at = whole(path, text, 0), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for parts in windows.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(sum(r.length for r in parts) < 64 for parts in windows.values()) <= 1


def test_packing_takes_related_neighbours_first():
    a, b = np.arange(5), np.arange(50, 55)
    windows = list(packed_windows([a, b, a, b], np.ones(60), 10))
    assert [{piece for piece, _, _ in w} for w in windows] == [{0, 2}, {1, 3}]


def test_related_documents_meet_across_many_shards(spark, folder):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(600)]
    # Document k is about subject k % 20, which has 30 words of its own.
    texts = [" ".join(draw.choices(words[k % 20 * 30 :][:30], k=12)) for k in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    windows = defaultdict(list)
    for r in pack_documents(docs, f"{folder}/byte_bpe_50k.json", window=256, shard_size=40).collect():
        windows[r.sequence_id].append(r.doc_id % 20)
    alike = sum(max(map(subjects.count, subjects)) for subjects in windows.values())
    assert alike > 0.8 * sum(map(len, windows.values()))


def test_a_seed_asks_with_all_its_terms():
    # Twenty rare terms that only the seed has outweigh the one that it shares with the last piece.
    seed, other = np.arange(21), np.arange(30, 51)
    idf = np.where(np.arange(60) == 20, 1.0, 2.0)
    windows = list(packed_windows([seed, other, np.append(other[:-1], 20)], idf, 42))
    assert [piece for piece, _, _ in windows[0]] == [0, 2]


def test_packing_of_an_empty_table(spark, folder):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), f"{folder}/byte_bpe_50k.json").count() == 0


def test_token_files_round_trip(spark, folder, tmp_path):
    path = f"{folder}/word_bpe_49k.json"
    rows = sorted([*ROWS, (None, "no id"), (5, "same id")], key=lambda r: (r[0] is not None, r[0]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).repartition(3)
    found = tokenized_corpus(docs, path, folder=str(tmp_path / "a")).orderBy("start").collect()
    at = 0
    for r in found:
        candidates = [whole(path, text, 2) for doc_id, text in rows if doc_id == r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) in [(at, len(ids), zlib.crc32(ids)) for ids in candidates]
        at += r.n_tokens
    assert [r.doc_id for r in found] == [r[0] for r in rows]


def test_single_documents_and_damage(spark, folder, tmp_path):
    path = f"{folder}/word_bpe_49k.json"
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    name = write_token_files(docs, str(tmp_path), path, 2).first().path
    file = TokenFile(name)
    k = file.doc_ids().to_pylist().index(4)
    assert file.tokens(k).tolist() == whole(path, ROWS[0][1], 2).tolist()
    content = bytearray(open(name, "rb").read())
    content[int(file.starts[k]) + 12] ^= 255
    open(name, "wb").write(content)
    with pytest.raises(Exception):
        TokenFile(name).tokens(k)
    assert tokenized_corpus(docs.limit(0), path, folder=str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("block", [1 << 23, 300])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_by_word_equal_ids_of_whole_texts(folder, name, block, monkeypatch):
    # Made-up texts of letters that change or split when normalised, marks and spaces; one is longer than a block.
    monkeypatch.setattr(tokens, "BLOCK_BYTES", block)
    draw = random.Random(7)
    signs = "aéß日İÅｶ \n.,'_!<≠́­²각क़יִΣσ0 9\t　(s×t\x1c\xa0"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(draw.choices(signs, k=4000)), "it's said.  \n\n So (they) say " * 50]
    by_word = WordTokenizer(f"{folder}/{name}")
    whole_texts = by_word.tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        assert [ids.tolist() for ids in by_word.encode(pa.array(texts))] == [found.ids for found in whole_texts]
