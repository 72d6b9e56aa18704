import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from digit_audit.llm.packing import pack, pack_documents, piece_checksums
from digit_audit.llm.word_tokens import WordTokenizer

WORDS = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Plain words, it's fine; we'll see 1234.",
        "ΟΔΟΣ ΟΔΟΣ. ΣΑΣ İstanbul ǅ",
        "cafe\u0301 Ａｂｃ ½ \u200b\ufeff 漢字 👩‍👩‍👧",
        "a\x1cb\x1d\x85c\u00a0d\u2003e\x00f\u180eg",
        "text with <|endoftext|> inside and <|startoftext|>",
        "ÉCOLE   élève\t\r\n\x0bStraße_x__y --- ***",
    ],
)
def test_ids_equal_those_of_the_tokenizer(text):
    expected = Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordTokenizer(WORDS).ids(text), dtype="<u4").tolist() == expected


def test_other_tokenizers_encode_whole_texts():
    path = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    text = "Two  spaces and\nlines"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordTokenizer(path).ids(text), dtype="<u4").tolist() == expected


@pytest.mark.parametrize("lengths", [[], [1], [4096], [4095, 1], [9000, 3, 3000, 3000, 3000], list(range(1, 700))])
def test_sequences_are_full_and_pieces_cover_documents(lengths):
    pieces = pack(lengths)
    sequences, docs = defaultdict(list), defaultdict(list)
    for doc, start, n, sequence, offset in pieces:
        sequences[sequence].append((offset, n))
        docs[doc].append((start, n))
    for parts, size in [*((p, None) for p in sequences.values()), *((docs[i], n) for i, n in enumerate(lengths))]:
        at = 0
        for start, n in sorted(parts):
            assert start == at and n > 0
            at += n
        assert at == size if size is not None else at == 4096 or at & (at - 1) == 0 and at < 4096


def test_costs_are_balanced():
    lengths = np.random.default_rng(0).integers(10, 2500, 3000).tolist()
    cost = defaultdict(float)
    for _, _, n, sequence, _ in pack(lengths):
        cost[sequence] += n + n * n / 8192
    full = np.array([c for c in cost.values() if c > 4096])
    in_order = np.array([sum(lengths[i : i + 3]) + sum(n * n for n in lengths[i : i + 3]) / 8192 for i in range(0, 3000, 3)])
    assert full.std() / full.mean() < 0.5 * in_order.std() / in_order.mean()


def test_table(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).repartition(3)
    tokenizer = Tokenizer.from_file(WORDS)
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"], add_special_tokens=False).ids, 2] for r in docs.collect()}
    seen = defaultdict(int)
    for r in piece_checksums(docs, WORDS).collect():
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        piece = np.array(own[r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert r["ids_crc32"] == zlib.crc32(piece.tobytes())
        seen[r["doc_id"]] += r["length"]
    assert seen == {i: len(x) for i, x in ids.items()}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "some words"), (3, "long words " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids", "3 AS id").coalesce(1)
    got = pack_documents(docs, WORDS).collect()
    assert {r["doc_id"] for r in got} == {1, 2, 3, None}
    assert sum(r["length"] for r in got) == 3 + 3 + 40_001
    assert [r["ids"] for r in got if r["doc_id"] == 1] == [bytes([2, 0, 0, 0])]
    assert pack_documents(docs.limit(0), WORDS).collect() == []
