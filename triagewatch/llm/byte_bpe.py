"""Byte-level BPE with sentencepiece, from a vocabulary of ranked byte strings.

The sentencepiece model is written straight from the vocabulary, without training:
each byte is a character of its own, a token is the string of its bytes' characters,
and its score is its negative rank, so the pair with the lowest rank merges first.
Texts are split by a pattern beforehand, and merges don't cross the parts. Token ids
are ranks, and decoding puts the tokens' bytes together again.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from triagewatch.llm import textbytes as tb

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of texts whose tokens a task remembers.
REMEMBERED = 300_000
#: Character of byte 0; those of the other bytes follow.
_FIRST = 0x100
_CHARACTERS = {b: _FIRST + b for b in range(256)}


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Tokens in order of rank, from a file with a base64 token and its rank on each line.

    ``path`` is the file, or a folder that holds ``byte_bpe_50k.tiktoken``; by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    file = Path(path or os.environ["TOKENIZER_DIR"])
    file = file / VOCABULARY if file.is_dir() else file
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file.read_bytes().splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the ranks; the unknown piece comes last."""
    pieces = b"".join(_field(1, _field(1, _characters(token).encode()) + _field(2, float(-rank))) for rank, token in enumerate(vocabulary))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, len(vocabulary))  # BPE, size, unknown piece
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no added, removed or replaced spaces
    return pieces + unknown + _field(2, trainer) + _field(3, normalizer)


class _Parts(dict):
    """Token ids of parts of texts, as the bytes of 32-bit numbers; made when first asked for."""

    def __init__(self, model: bytes, vocabulary: list[bytes]):
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.whole = {token: rank for rank, token in enumerate(vocabulary)}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        data = part.encode("utf-8", "surrogatepass")
        # a part that is a token is that token, even where merges wouldn't lead to it
        ids = [self.whole[data]] if data in self.whole else self.encode(_characters(data))
        self[part] = out = np.array(ids, np.int32).tobytes()
        return out


def encoder(vocabulary: list[bytes], pattern: str = PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to its array of token ids; null counts as empty and has none."""
    model = sentencepiece_model(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        split, parts = regex.compile(pattern).findall, _Parts(model, vocabulary)
        for texts in columns:
            ids = [b"".join(map(parts.__getitem__, split(text.as_py() or ""))) for text in texts]
            yield tb.lists(np.frombuffer(b"".join(ids), np.int32), [len(x) // 4 for x in ids], pa.int32())

    return encode


def decoder(vocabulary: list[bytes]) -> Callable[[Column], Column]:
    """A function from an array of token ids to the bytes that they stand for; null gives none."""
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(vocabulary.__getitem__, x.values.to_numpy())) if x.is_valid else b"" for x in ids], pa.binary())

    return decode
