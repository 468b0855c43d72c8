import sys

import pytest
import tiktoken

from tests.llm.texts import ODD, corpus
from triagewatch.llm.byte_bpe import PATTERN, VOCABULARY, decoder, encoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def check(spark, vocabulary, texts):
    want = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={x: i for i, x in enumerate(vocabulary)}, special_tokens={})
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    ids = docs.select("text", encoder(vocabulary)(docs.text).alias("ids"))
    for text, ids, data in ids.select("text", "ids", decoder(vocabulary)(ids.ids)).collect():
        assert ids == want.encode_ordinary(text or "")
        assert bytes(data) == (text or "").encode()


def test_ids_and_round_trip(spark, vocabulary):
    every = "".join(chr(i) for i in range(0x3100) if chr(i).isprintable() or chr(i).isspace())
    code = "def f(x):\n\t\treturn  x['it''s']   \n\n\n  \r\n<|endoftext|> I'll we'VE 12345 ½ ①"
    check(spark, vocabulary, [*corpus(1, 40), *ODD, every, " ".join(every), code, "aaaaaaaaaa" * 300, "\x00\x1c\x1d\x85​﻿", chr(sys.maxunicode)])


def test_every_token_alone(spark, vocabulary):
    whole = []
    for token in vocabulary:
        try:
            whole.append(token.decode())
        except UnicodeDecodeError:
            pass
    check(spark, vocabulary, whole[::7])


def test_empty_table_and_paths(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(encoder(vocabulary)(docs.text)).collect() == []
    (tmp_path / VOCABULARY).write_bytes(b"YQ== 0\nYg== 1\nYWI= 2\n")
    assert read_vocabulary(str(tmp_path)) == read_vocabulary(str(tmp_path / VOCABULARY)) == [b"a", b"b", b"ab"]
