"""Tokenising documents and packing them into sequences of equal cost.

Attention makes a long piece dearer than short ones of the same total length, so a sequence is
charged a linear and a quadratic term for each piece. Pieces are taken in descending length and
go to the cheapest sequence that still has room; a piece that fits nowhere is cut. Each task packs
what it reads, a bounded number of tokens at a time, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import heapq
import os
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketbars.llm.text import utf8

LENGTH = 2048
CHUNK_TOKENS = 1 << 20
CACHED_WORDS = 800_000
MARKS = ".,;:!?"

PIECE = {
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
}


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    For tokenizers that drop white space and mark the last token of a word: there the ids of a
    text are the ids of its words in a row, and most words of a corpus have been seen before.
    Where capitals and marks after a word do not change its ids, ``encode`` learns it once for all of them.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError("the tokenizer must mark word ends")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.cached_words = cached_words
        self.known: dict[bytes, bytes] = {}
        self.folds = self._can_fold()

    def _can_fold(self) -> bool:
        """Whether ids stay the same in lower case and with a space between a letter and a mark.

        Added tokens are found in the text as it stands, so none may be a plain word or hold a mark.
        """
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if any(token.isalpha() or set(token) & set(MARKS + " ") for token in added):
            return False
        pairs = [(letter, mark) for letter in string.ascii_letters for mark in MARKS]
        as_is, folded = self._ids([" ".join(a + b for a, b in pairs), " ".join(f"{a.lower()} {b}" for a, b in pairs)])
        return np.array_equal(as_is, folded)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def _learn_plain(self, words: list[bytes], texts: list[str]) -> None:
        """Encode many words as one text and cut the ids at the word ends, which cost far less."""
        ids = self._ids([" ".join(texts)])[0]
        last = np.flatnonzero(self.ends[ids])
        upto = np.cumsum([1 + (text[-1] in MARKS) for text in texts])
        if len(last) != upto[-1]:
            self._learn_each(words, texts)
            return
        cuts = [0, *(4 * (last[upto - 1] + 1)).tolist()]
        self.known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:]))))

    def _learn_each(self, words: list[bytes], texts: list[str]) -> None:
        self.known.update(zip(words, (ids.tobytes() for ids in self._ids(texts))))

    def learn(self, words: set[bytes]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.cached_words:
            self.known.clear()
            new = words
        new = list(new)
        # No word holds a line feed, so all are decoded at once.
        texts = b"\n".join(new).decode("utf-8", "replace").split("\n")
        plain = [text.rstrip(MARKS).isalpha() for text in texts]
        plain_words, plain_texts = list(compress(new, plain)), list(compress(texts, plain))
        for i in range(0, len(plain_words), 2000):
            self._learn_plain(plain_words[i : i + 2000], plain_texts[i : i + 2000])
        other = [not is_plain for is_plain in plain]
        self._learn_each(list(compress(new, other)), list(compress(texts, other)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, given as UTF-8 bytes, as little-endian unsigned 32-bit numbers."""
        texts = texts.cast(pa.large_binary())
        if self.folds:
            texts = pc.replace_substring_regex(texts, pattern=f"([A-Za-z])([{MARKS}])", replacement=r"\1 \2")
        split = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        if self.folds:
            words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        words = words.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, words))
        unknown = [i for i, known in enumerate(ids) if known is None]
        self.learn({words[i] for i in unknown})
        for i in unknown:
            ids[i] = self.known[words[i]]
        in_text_order = pa.ListArray.from_arrays(split.offsets, pa.array(ids, pa.large_binary()).take(coded.indices))
        return pc.binary_join(in_text_order, pa.scalar(b"", pa.large_binary())).to_numpy(zero_copy_only=False).tolist()


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so the tasks it runs one after another share the known words."""
    return WordEncoder(definition)


def assign(lengths: list[int], capacity: int = LENGTH, quadratic: float = 1 / LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths; returns (document, start, length, sequence, offset).

    As many sequences are opened as the total needs, so all padding together is less than one
    sequence. Whole multiples of the capacity are cut off first and fill sequences of their own.
    """
    pieces, waiting, sequence = [], [], 0
    for doc, total in enumerate(lengths):
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if total > whole:
            waiting.append((whole - total, doc, whole))
    heapq.heapify(waiting)
    count = -(sum(length for length, _, _ in waiting) // capacity)
    open_sequences = [(0.0, sequence + i, 0) for i in range(count)]
    while waiting:
        length, doc, start = heapq.heappop(waiting)
        length, passed = -length, []
        while open_sequences and open_sequences[0][2] + length > capacity:
            passed.append(heapq.heappop(open_sequences))
        if open_sequences:
            cost, target, used = heapq.heappop(open_sequences)
        else:
            cost, target, used = passed.pop(min(range(len(passed)), key=lambda i: passed[i][2]))
            room = capacity - used
            heapq.heappush(waiting, (room - length, doc, start + room))
            length = room
        pieces.append((doc, start, length, target, used))
        if used + length < capacity:
            passed.append((cost + length + quadratic * length * length, target, used + length))
        for entry in passed:
            heapq.heappush(open_sequences, entry)
    return pieces


def _chunks(batches: Iterable[pa.RecordBatch], encoder: WordEncoder, end_id: int) -> Iterator[tuple[list, list[bytes]]]:
    """Documents with their token bytes, about ``CHUNK_TOKENS`` at a time."""
    end = np.array([end_id], dtype="<u4").tobytes()
    ids, coded, size = [], [], 0
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            ids += part.column(0).to_pylist()
            for data in encoder.encode(part.column(1)):
                coded.append(data + end)
                size += len(coded[-1]) // 4
            if size >= CHUNK_TOKENS:
                yield ids, coded
                ids, coded, size = [], [], 0
    if ids:
        yield ids, coded


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """Cut all documents into pieces and place every piece in a sequence of at most ``length`` tokens.

    ``tokenizer`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; it is read once and sent to the tasks. ``end_id`` closes every document.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset.
    Null and empty texts are documents of one token. Ids may be null or repeated: every row is a
    document of its own. Other columns are ignored; an empty table gives no pieces.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = word_encoder(definition.value), TaskContext.get().partitionId() << 33
        for ids, coded in _chunks(batches, encoder, end_id):
            pieces = assign([len(data) // 4 for data in coded], length, 1 / length)
            rows = [
                (start, n, zlib.crc32(coded[doc][4 * start : 4 * (start + n)]), len(coded[doc]) // 4, next_id + seq, offset)
                for doc, start, n, seq, offset in pieces
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECE.values())]
            names = pa.array([ids[piece[0]] for piece in pieces], id_type)
            yield pa.RecordBatch.from_arrays([names, *columns], ["doc_id", *PIECE])
            next_id += 1 + max(piece[3] for piece in pieces)

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in PIECE)
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, schema)
