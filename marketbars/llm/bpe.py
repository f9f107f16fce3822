"""Byte-pair encoding of texts that share passages, and decoding.

A rolling hash of the last 32 bytes says where a text is cut, so a passage that stands in many texts is
cut alike in all of them, whatever surrounds it. A chunk's ids are worked out when it is first met and
used again wherever it recurs. A cut may fall inside a word, where ids depend on both sides: there the
text around the cut is encoded again, over as many chunks as it takes until both ends fall on white
space. No token spans white space, so from there on the ids agree exactly with those of the whole text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketbars.llm.packing import WordEncoder
from marketbars.llm.text import utf8

# One byte in this many ends a chunk, on average.
CHUNK_BYTES = 512
CACHED_WORDS = 1_600_000
REMEMBERED_BYTES = 16 * 1024 * 1024
ROWS = 256

BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[bytes]:
    """The chunks of a text; where a cut lies depends only on the 32 bytes before it."""
    rolling = BYTE_HASHES[np.frombuffer(text, dtype=np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    ends = (np.flatnonzero(rolling < (1 << 32) // chunk_bytes) + 1).tolist()
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)]) if a < b]


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks, up to a bounded size.

    For tokenizers that drop white space and mark the last token of a word, as ``WordEncoder`` wants.
    """

    def __init__(self, definition: str, chunk_bytes: int = CHUNK_BYTES, remembered_bytes: int = REMEMBERED_BYTES):
        self.words = WordEncoder(definition, CACHED_WORDS)
        self.chunk_bytes, self.remembered_bytes = chunk_bytes, remembered_bytes
        # Each chunk's text before its first white space, the ids from there to its last, and the text after.
        self.known: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self.size = 0

    def _learn(self, chunks: set[bytes]) -> None:
        new = chunks.difference(self.known)
        if self.size + sum(map(len, new)) > self.remembered_bytes:
            self.known.clear()
            self.size, new = 0, chunks
        self.size += sum(map(len, new))
        inner = {}
        for chunk in new:
            words = chunk.split()
            if words and len(words[0]) == len(chunk):
                self.known[chunk] = None
                continue
            head = b"" if chunk[:1].isspace() else words.pop(0)
            tail = b"" if chunk[-1:].isspace() else words.pop()
            inner[chunk] = head, words, tail
        self.words.learn(set().union(*(words for _, words, _ in inner.values())))
        for chunk, (head, words, tail) in inner.items():
            self.known[chunk] = head, b"".join(map(self.words.known.__getitem__, words)), tail

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        cuts = [cut(text, self.chunk_bytes) for text in texts]
        self._learn(set().union(*cuts))
        plans, joined = [], set()
        for chunks in cuts:
            plan, across = [], b""
            for chunk in chunks:
                entry = self.known[chunk]
                if entry is None:
                    across += chunk
                    continue
                plan += [across + entry[0], entry[1]]
                across = entry[2]
            plan.append(across)
            joined.update(plan[::2])
            plans.append(plan)
        joined.discard(b"")
        self.words.learn(joined)
        ids = {word: self.words.known[word] for word in joined} | {b"": b""}
        for plan in plans:
            plan[::2] = [ids[word] for word in plan[::2]]
        return [b"".join(plan) for plan in plans]


@functools.lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """One encoder per Python worker, so the tasks it runs one after another share the known chunks."""
    return ChunkEncoder(definition)


class Decoder:
    """The text of ids, as the tokenizer's own ``decode`` gives it when no token is skipped."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        # Without a decoder of its own, a tokenizer joins tokens by spaces; looking them up here is much cheaper.
        self.tokenizer = tokenizer if tokenizer.decoder else None
        self.tokens = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}

    def decode(self, ids: list[int]) -> str:
        if self.tokenizer:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _definition(docs: DataFrame, tokenizer: str | None):
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _ids(encoder: ChunkEncoder, texts: pa.Array) -> pa.ListArray:
    coded = encoder.encode(texts.to_pylist())
    ends = np.cumsum([0, *(len(data) // 4 for data in coded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), dtype="<i4")))


def _texts(decoder: Decoder, ids: pa.ListArray) -> pa.Array:
    every, ends = ids.flatten().to_numpy().tolist(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
    return pa.array([decoder.decode(every[a:b]) for a, b in zip(ends, ends[1:])], pa.string())


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS))


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """doc_id and ids, the token ids of the whole text without special tokens around it.

    ``tokenizer`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; it is read once and sent to the tasks. With ``decoded``, the ids are decoded
    at once, as by ``decode_documents``. Null and empty texts have no ids. Every row is encoded, also
    with a null or repeated doc_id. Other columns are ignored; an empty table gives an empty result.
    """
    definition = _definition(docs, tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(definition.value)
        for part in _parts(batches):
            ids = _ids(encoder, part.column(1))
            columns = {"doc_id": part.column(0), "ids": ids}
            if decoded:
                columns["text"] = _texts(decoder(definition.value), ids)
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", text string" * decoded
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, what the ids stand for; null ids count as none."""
    definition = _definition(encoded, tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, _texts(decoder(definition.value), part.column(1))], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
