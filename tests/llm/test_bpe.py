"""Byte-level BPE against the tiktoken library and as an exact round trip."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken

from scrubjay.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(bpe.rank_file_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    with open(bpe.rank_file_path(), "rb") as file:
        return bpe.Codec(file.read())


def texts():
    draw = random.Random(5)
    pieces = ["the", " of", "  ", " \n", "\n", "\n\n x", "é", "日本語", "😀", "’s", "'s", "'re", "123", "½", "²",
              "!?", " ", "\t", "\x1c", "\x85", "\xa0", " ", "aaaa", "ab", "<|endoftext|>", "ß", "́", "\x00"]
    yield from ["", " ", "  ", "a", "a ", " a", "a  b", "\n a", "a" * 5000, "ab" * 3000, "日本" * 2000, "=" * 999]
    for _ in range(400):
        yield "".join(draw.choice(pieces) for _ in range(draw.randrange(30)))
    for _ in range(60):
        yield "".join(draw.choice("abcde") for _ in range(draw.randrange(300)))


def test_ids_equal_the_library(codec, library):
    whole = list(texts())
    packed = codec.encode(whole)
    for text, ids in zip(whole, packed):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
    assert codec.decode(packed) == [text.encode() for text in whole]


def test_both_queues_agree(codec):
    draw = random.Random(6)
    pieces = [bytes(draw.choice(b"abct hein") for _ in range(draw.randrange(1, 200))) for _ in range(500)]
    ids, ends = codec.merge_many(pieces)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [codec.merge(p) for p in pieces]


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "some text", 9), (1, "some text", 9), (None, None, None), (2, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    got = {tuple(r) for r in bpe.tokenised(docs, bpe.rank_file_path()).selectExpr(
        "doc_id", "octet_length(token_ids) > 0", "cast(decoded as string)").collect()}
    assert got == {(1, True, "some text"), (None, False, ""), (2, False, "")}
    assert bpe.tokenised(docs.limit(0), bpe.rank_file_path()).count() == 0
