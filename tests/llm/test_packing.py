"""Packed pieces against the tokenizer itself, on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripgrid.llm import words
from tripgrid.llm.packing import pack_documents
from tripgrid.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, length int, rank int, piece string, sequence_id string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    parts = ["Rain", " fell", "\n\n", "  ", "\t", "don't", " 2024", "...", "é", "Straße", " 雨が", "😀", " ", "\x0b", "<|endoftext|>", "x", "\r\n", " ", "ǅ", "'S"]
    found = ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(300)]
    return [*found, None, "", " ", "x<|endoftext|>y", "<|endoftext|>", "word " * 3000, "x" * 5000, found[0]]


def test_ids_equal_those_of_the_tokenizer(vocabulary, texts):
    plain = Tokenizer.from_file(vocabulary)
    encoder = Encoder(vocabulary)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string()))):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_pieces_hold_every_document_whole(spark, vocabulary, texts):
    plain = Tokenizer.from_file(vocabulary)
    rows = [(i, text, 1, 2, "x", "y") for i, text in enumerate(texts)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary, capacity=256).collect()
    pieces, sequences = {}, {}
    for row in found:
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert set(pieces) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, row in enumerate(sorted(pieces[doc_id], key=lambda r: r["piece"])):
            assert (row["piece"], row["start"]) == (number, at)
            assert number == 0 or row["length"] == 256
            assert row["ids_crc32"] == zlib.crc32(ids[at : at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(r["length"] for r in found) / 256 * 1.02 + 1


def test_repeated_null_ids_and_empty_tables(spark, vocabulary):
    rows = [(None, "a b", 1, 2, "x", "y"), (7, "a b", 1, 2, "x", "y"), (7, "a b", 1, 2, "x", "y")]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary).collect()
    assert [r["length"] for r in found] == [3, 3, 3] and sorted(r["offset"] for r in found) == [0, 3, 6]
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).isEmpty()


def test_long_texts_leave_no_larger_table_behind():
    hashes = words.Words(pa.array(["word " * 300_000, "word"])).hashes()
    assert len(hashes) == 300_001 and len(np.unique(hashes)) == 1
    assert sum(table.nbytes for table in words._POWERS.values()) <= 1 << 24
