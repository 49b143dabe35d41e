"""SentencePiece encoding and decoding with a shared-prefix Viterbi pass.

Spaces become marks, and a text falls apart into marked words that no piece
crosses.  The distinct words of a block of documents are sorted, which lays
them out as a trie in depth-first order: each word starts with the forward
states of the prefix it shares with the word before, so a common prefix is
worked out once.

The vocabulary is a byte-pair one, whose pieces follow from the order of its
merges and not from a sum of scores.  A path is therefore open only where
the merges leave two neighbouring pieces as they are; exactly one path to
each position is, and its last piece is that position's forward state.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from carelens.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n+")
_KNOWN_WORDS = 500_000
_START, _PAIR, _ONE = 1 << 21, 1 << 22, (1,)
_ENDING = 4
# Texts are encoded in blocks of about this many characters.
_BLOCK_CHARS = 2_000_000


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a SentencePiece
    byte-pair model with byte fallback and no normalisation of its own."""

    def __init__(self, model: bytes):
        self.model = model
        self._load()

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.model = model
        self._load()

    def _load(self) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        ids = range(vocabulary.vocab_size())
        self.bytes_of = [b""] * len(ids)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.pieces = [vocabulary.id_to_piece(k) for k in ids]
        self.packed_ids = [array("i", [k]).tobytes() for k in ids]
        for k in ids:
            piece = self.pieces[k]
            if vocabulary.is_byte(k):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = k
                self.bytes_of[k] = bytes([value])
            elif not (vocabulary.is_control(k) or vocabulary.is_unknown(k)
                      or vocabulary.is_unused(k)):
                self.ids[piece] = k
                self.scores[piece] = vocabulary.get_score(k)
                self.bytes_of[k] = piece.replace(MARK, " ").encode()
        self._bytes_column = pa.array(self.bytes_of, pa.large_binary())
        if any(MARK in p.lstrip(MARK) or "\n" in p[:-1] + p[1:] for p in self.ids):
            raise ValueError("the vocabulary has pieces that go on after a space or line break")
        # Lengths of the pieces that can end where a word has these last
        # characters, up to four of them.
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            for n in range(2, min(len(piece), _ENDING) + 1):
                sizes.setdefault(piece[-n:], {1}).add(len(piece))
        for end, found in sizes.items():
            found.update(n for n in range(2, len(end)) if end[-n:] in self.ids)
        self._lengths = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self._histories: dict[str, tuple[bool, list]] = {}
        self._stays: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

    def _merges(self, piece: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """Whether merging the characters of ``piece`` gives the piece, and
        the merges on the way: rank, then first and last part after it."""
        if piece not in self._histories:
            parts, steps = list(piece), []
            while len(parts) > 1:
                pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                         if a + b in self.scores]
                if not pairs:
                    break
                rank, k = min(pairs)
                parts[k: k + 2] = [parts[k] + parts[k + 1]]
                steps.append((rank, parts[0], parts[-1]))
            self._histories[piece] = len(parts) == 1, steps
        return self._histories[piece]

    def _kept_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces gives just these
        two: no merge across their border may come first."""
        whole, right_steps = self._merges(right)
        if not whole or not left:
            return whole
        left_steps = self._merges(left)[1]
        end, begin, i, j = left[-1], right[0], 0, 0
        while True:
            across = -self.scores.get(end + begin, -math.inf)
            in_left = left_steps[i][0] if i < len(left_steps) else math.inf
            in_right = right_steps[j][0] if j < len(right_steps) else math.inf
            if across < in_left and across <= in_right and across < math.inf:
                return False
            if in_left == in_right == math.inf:
                return True
            if in_left <= in_right:
                end, i = left_steps[i][2], i + 1
            else:
                begin, j = right_steps[j][1], j + 1

    def encode_sorted(self, words: Iterable[str]) -> Iterator[bytes]:
        """Ids of each of the sorted ``words``, as packed 32-bit integers."""
        ids, lengths, stays = self.ids, self._lengths, self._stays
        # Per position of the word: the id of the piece that ends there (for a
        # character without one, a negative number), and all ids up to it.
        before, last, packed = "", [_START], [b""]
        for word in words:
            same = min(len(before), len(word))
            while not word.startswith(before[:same]):
                same -= 1
            del last[same + 1:], packed[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for size in (lengths.get(word[max(0, end - _ENDING):end])
                             or lengths.get(word[max(0, end - 3):end])
                             or lengths.get(word[max(0, end - 2):end], _ONE)):
                    piece = word[end - size:end] if size <= end else ""
                    k = ids.get(piece)
                    if k is None:
                        if size > 1:
                            continue
                        k = -1 - ord(piece)
                    pair = last[end - size] * _PAIR + k
                    open_path = stays.get(pair)
                    if open_path is None:
                        open_path = stays[pair] = self._kept_apart(
                            self._piece(last[end - size]), piece)
                    if open_path:
                        last.append(k)
                        packed.append(packed[end - size] + self._packed(k))
                        break
            before = word
            yield packed[-1]

    def _piece(self, k: int) -> str:
        return "" if k == _START else self.pieces[k] if k >= 0 else chr(-1 - k)

    def _packed(self, k: int) -> bytes:
        """The id, or the ids of the bytes of a character without one."""
        if k >= 0:
            return self.packed_ids[k]
        return array("i", [self.byte_ids[b] for b in chr(-1 - k).encode("utf-8", "replace")]) \
            .tobytes()

    def _split(self, text: str) -> list[str]:
        if not text:
            return []
        return _WORD.findall(MARK + text.replace(" ", MARK))

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of every text; None for None."""
        split = [None if t is None else self._split(t) for t in texts]
        words = set().union(*filter(None, split))
        if len(self._words) + len(words) > _KNOWN_WORDS:
            self._words = {}
            self._stays = {} if len(self._stays) > 2 * _KNOWN_WORDS else self._stays
        new = sorted(words - self._words.keys())
        for word, ids in zip(new, self.encode_sorted(new)):
            self._words[word] = ids
        return [None if found is None else
                np.frombuffer(b"".join(map(self._words.__getitem__, found)), np.int32)
                for found in split]

    def decode(self, rows: pa.ListArray) -> list[str | None]:
        """The text of every list of ids; None for a NULL list.  Bytes that
        are no valid text become U+FFFD."""
        pieces = self._bytes_column.take(rows.flatten())
        _, borders, data = pieces.buffers()
        borders = np.frombuffer(borders, np.int64) if len(pieces) else np.zeros(1, np.int64)
        data = memoryview(data or b"")
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ends = borders[np.append(0, np.cumsum(lengths))].tolist()
        return [bytes(data[start:end]).removeprefix(b" ").decode("utf-8", "replace") if valid else None
                for start, end, valid in zip(ends, ends[1:], rows.is_valid().to_pylist())]


def load_codec(path: str | None = None) -> PieceCodec:
    """The codec of a model file, by default ``MODEL_FILE`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return PieceCodec(file.read())


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """(doc_id, token_ids) of every row.  A NULL text has NULL ids and an
    empty one none.  Only ``doc_id`` and ``text`` are read."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, chars = 0, 0
            for end in range(1, batch.num_rows + 1):
                chars += len(batch.column(1)[end - 1].as_py() or "")
                if chars >= _BLOCK_CHARS or end == batch.num_rows:
                    part = batch.slice(start, end - start)
                    ids = shared.value.encode(part.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(ids, pa.list_(pa.int32()))],
                        names=["doc_id", "token_ids"])
                    start, chars = end, 0

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, StructType([
        rows.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """``encoded`` with column ``decoded``, the text of its ``token_ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(shared.value.decode(ids), pa.string())

    return encoded.withColumn("decoded", decode("token_ids"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, their number and the digest of the text
    that they decode to."""
    codec = load_codec()
    encoded = encode_documents(read_table(spark, base, "documents"), codec)
    return decode_documents(encoded, codec).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))
