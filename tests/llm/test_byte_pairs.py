"""Encoding against the tiktoken library with the same ranks, and the round trip."""

import os
import random

import pytest
import tiktoken

from caseflow.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts, load_ranks, merge_word


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def oracle(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_words_merge_as_in_the_library(ranks, oracle):
    r = random.Random(1)
    for alphabet in ("ab", "etaoinshr", "aéß漢😀x", "0123456789"):
        for _ in range(400):
            word = "".join(r.choice(alphabet) for _ in range(r.randrange(1, 40)))
            assert merge_word(word.encode(), ranks) == oracle._encode_single_piece(word)
    assert len(merge_word(b"a" * 50_000, ranks)) == len(oracle._encode_single_piece("a" * 50_000))


def test_texts_encode_as_in_the_library(spark, ranks, oracle):
    odd = ["", None, " ", "\n\n  x", "don't   stop'll", "é   漢字 ١٢٣ a\x85b\x1cc", "<|endoftext|> 😀😀", "x" * 3000, " \t\r\n", "a  \n b​", "﻿ok"]
    r = random.Random(3)
    odd += ["".join(r.choice("ab é'\n\t .1٣st<|") for _ in range(r.randrange(300))) for _ in range(100)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, Token_IDs int").repartition(3)
    for x in decode_tokens(encode_texts(df, ranks), ranks).collect():
        text = odd[x.doc_id] or ""
        assert x.token_ids == oracle.encode_ordinary(text), text
        assert bytes(x.decoded) == text.encode() and x.text == odd[x.doc_id]
    assert decode_tokens(encode_texts(df.limit(0), ranks), ranks).count() == 0
