"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings and their merge ranks. Each byte is mapped to one
printable character, so the vocabulary becomes an ordinary sentencepiece BPE
model: a piece's score is its negative rank, and the normaliser is the identity.
Pre-tokens found by the split pattern are encoded one by one; decoding maps the
pieces back to bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipflow.runs import ship_code

#: How texts are cut into pre-tokens before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_FIRST_SYMBOL = 0x100
_CACHE_SIZE = 400_000
_ROWS = 256


def rank_path(folder: str | None = None) -> str:
    """The multilingual rank file in the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def build_model(path: str) -> bytes:
    """A serialised sentencepiece model with the ids and merges of a rank file."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    with open(path, "rb") as lines:
        ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranks] != list(range(len(ranks))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
    model = proto.ModelProto()
    for rank, token in ranks:
        model.pieces.add(piece="".join(chr(_FIRST_SYMBOL + b) for b in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to ids and ids to bytes; remembers the packed ids of frequent pre-tokens."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        tokens = [bytes(ord(c) - _FIRST_SYMBOL for c in self.processor.id_to_piece(i)) for i in range(self.processor.get_piece_size() - 1)]
        self.token_data = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.known: dict[str, bytes] = {}

    def _learn(self, tokens: list[str]) -> None:
        raw = np.frombuffer(b"\xff".join([t.encode() for t in tokens]), np.uint8)  # 0xFF is in no UTF-8 text
        mapped = (raw.astype("<u2") + _FIRST_SYMBOL).tobytes().decode("utf-16-le").split(chr(_FIRST_SYMBOL + 0xFF))
        ids = self.processor.encode(mapped, num_threads=1)
        packed = np.fromiter(itertools.chain.from_iterable(ids), np.int32).tobytes()
        end = 0
        for token, own in zip(tokens, ids):
            start, end = end, end + 4 * len(own)
            self.known[token] = packed[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers."""
        split = [self.split(text) for text in texts]
        tokens = set().union(*split)
        if len(self.known) > _CACHE_SIZE:
            self.known.clear()
        if new := tokens.difference(self.known):
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, own)) for own in split]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        sizes = self.token_sizes[ids]
        shift = self.token_starts[ids] - (np.cumsum(sizes) - sizes)
        return self.token_data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """One codec per Python worker and model."""
    return Codec(model)


def encode_and_decode(docs: DataFrame, model: bytes, keep_text: bool = False) -> DataFrame:
    """Each document's doc_id, token_ids and decoded bytes, which equal the text's UTF-8 bytes; and the text, if wanted.

    A null text counts as empty and has no ids; rows are neither dropped nor merged.
    """
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                packed = coder.encode([text or "" for text in part.column("text").to_pylist()])
                decoded = pa.array([coder.decode(np.frombuffer(ids, np.int32)).tobytes() for ids in packed], pa.binary())
                at = pa.array(np.cumsum([0] + [len(ids) // 4 for ids in packed]), pa.int32())
                ids = pa.ListArray.from_arrays(at, pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.record_batch([part.column("doc_id"), ids, decoded, *([part.column("text")] * keep_text)], names)

    names = ["doc_id", "token_ids", "decoded", *(["text"] * keep_text)]
    schema = "doc_id bigint, token_ids array<int>, decoded binary" + ", text string" * keep_text
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, schema)
