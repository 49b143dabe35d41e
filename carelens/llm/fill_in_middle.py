"""Fill-in-the-middle training texts over seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of
lines and characters up to its end.  The transformation cuts a text after two
of its lines and moves the middle behind the rest.  The counts tell in which
frames the cuts lie: only those are decompressed, and all others go into the
result as they are.  Texts are read back, and digests taken, frame by frame,
so a very long text is never held as a whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelens.llm.common import read_table

# Bytes of text in a frame.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_NEWLINE = 10


def _chars(data: bytes) -> int:
    """Characters of UTF-8 bytes: all but the bytes that continue one."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def frame_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n, marked, frames) of every row: the number of lines, whether
    the text holds one of the marks, and its frames with ``data`` and the
    ``lines`` ended and ``chars`` up to the end of each.  A NULL text counts
    as empty and has no frames.  Only ``doc_id`` and ``text`` are read."""

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            counts, marked, borders, data, lines, chars = [], [], [0], [], [], []
            for text in batch.column(1):
                whole = text.as_buffer().to_pybytes() if text.is_valid else b""
                ended = length = 0
                for start in range(0, len(whole), FRAME_BYTES):
                    part = whole[start:start + FRAME_BYTES]
                    ended += part.count(b"\n")
                    length += _chars(part)
                    data.append(compress(part))
                    lines.append(ended)
                    chars.append(length)
                counts.append(ended + (not whole.endswith(b"\n")) if whole else 0)
                marked.append(any(mark in whole for mark in MARKS))
                borders.append(len(data))
            frames = pa.StructArray.from_arrays(
                [pa.array(data, pa.binary()), pa.array(lines, pa.int64()), pa.array(chars, pa.int64())],
                names=["data", "lines", "chars"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(marked, pa.bool_()),
                 pa.ListArray.from_arrays(pa.array(borders, pa.int32()), frames)],
                names=["doc_id", "n", "marked", "frames"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(frame, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, "
                           "marked boolean, frames array<struct<data binary, lines long, chars long>>")


class FramedText:
    """A text as frames; places in it are (frame, byte of the frame)."""

    def __init__(self, frames: list[bytes]):
        self.frames = frames
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._last: tuple[int, bytes] = -1, b""

    def data(self, k: int) -> bytes:
        if self._last[0] != k:
            self._last = k, self._decompress(self.frames[k])
        return self._last[1]

    def after_lines(self, count: int, lines: list[int], chars: list[int]) -> tuple[tuple[int, int], int]:
        """The place after so many lines, and the characters before it."""
        k = bisect_left(lines, count)
        if count == 0:
            return (0, 0), 0
        if k == len(lines):
            return (k, 0), chars[-1]
        ends = np.flatnonzero(np.frombuffer(self.data(k), np.uint8) == _NEWLINE)
        end = int(ends[count - 1 - (lines[k - 1] if k else 0)]) + 1
        return (k, end), (chars[k - 1] if k else 0) + _chars(self.data(k)[:end])

    def find(self, mark: bytes, start: tuple[int, int]) -> tuple[int, int]:
        """The first place of ``mark``, which no frame border cuts."""
        k, at = start
        while (found := self.data(k).find(mark, at)) < 0:
            k, at = k + 1, 0
        return k, found

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[tuple[bool, bytes]]:
        """(whether it is a whole frame, its bytes) from ``start`` to ``end``;
        only frames that are cut are decompressed."""
        for k in range(start[0], min(end[0] + 1, len(self.frames))):
            first, last = start[1] if k == start[0] else 0, end[1] if k == end[0] else None
            if first == 0 and last is None:
                yield True, self.frames[k]
            elif last != 0:
                yield False, self.data(k)[first:last]

    def read(self, start: tuple[int, int] = (0, 0), end: tuple[int, int] | None = None) -> Iterator[bytes]:
        """The text from ``start`` to ``end``, frame by frame."""
        for whole, part in self.between(start, end or (len(self.frames), 0)):
            yield self._decompress(part) if whole else part


def _joined(parts: Iterable[tuple[bool, bytes]], compress) -> list[bytes]:
    """Frames of the parts: whole frames as they are, others joined."""
    frames, loose = [], []
    for whole, part in parts:
        if whole:
            if loose:
                frames.append(compress(b"".join(loose)))
                loose = []
            frames.append(part)
        else:
            loose.append(part)
    return frames + [compress(b"".join(loose))] if loose else frames


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text that was transformed, from the result and its form."""
    text, end = FramedText(frames), (len(frames), 0)
    if form == PLAIN:
        yield from text.read()
        return
    after = lambda place: (place[0], place[1] + len(PREFIX))
    first = after((0, 0))
    second = text.find(SUFFIX if form == PREFIX_FIRST else PREFIX, first)
    third = text.find(MIDDLE, after(second))
    parts = [(first, second), (after(second), third)]
    prefix, suffix = parts if form == PREFIX_FIRST else parts[::-1]
    for start, stop in (prefix, (after(third), end), suffix):
        yield from text.read(start, stop)


def fill_in_middle(framed: DataFrame, percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = 7) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, frames) of every framed
    text: ``percent`` of them are transformed, ``suffix_first_percent`` of
    these with the suffix before the prefix.

    The cuts and the form follow from the id and the seed alone, so rows that
    repeat an id and text have the same result; a NULL id counts as an empty
    one.  Empty texts and those that hold a mark stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    cuts = [number(k) % (F.col("n") + 1) for k in (0, 1)]
    form = F.when((F.col("n") == 0) | F.col("marked") | (number(2) % 100 >= percent), PLAIN) \
        .when(number(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            before, inside, outputs = [], [], []
            for form, cuts, frames in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(),
                                          batch.column(4)):
                data, lines, chars = (x.to_pylist() for x in frames.values.flatten())
                if form == PLAIN:
                    before.append(None)
                    inside.append(None)
                    outputs.append(data)
                    continue
                text, end = FramedText(data), (len(data), 0)
                first, chars_before = text.after_lines(cuts[0], lines, chars)
                last, chars_until = text.after_lines(cuts[1], lines, chars)
                prefix = [(False, PREFIX), *text.between((0, 0), first)]
                middle = [(False, MIDDLE), *text.between(first, last)]
                suffix = [(False, SUFFIX), *text.between(last, end)]
                order = prefix + suffix if form == PREFIX_FIRST else suffix + prefix
                before.append(chars_before)
                inside.append(chars_until - chars_before)
                outputs.append(_joined(order + middle, compress))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(before, pa.int64()), pa.array(inside, pa.int64()),
                 pa.array(outputs, pa.list_(pa.binary()))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    rows = framed.withColumn("digest", digest).select(
        "doc_id", "n", form.alias("form"), F.array(F.least(*cuts), F.greatest(*cuts)).alias("cuts"), "frames")
    return rows.mapInArrow(transform, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, "
                           "form string, prefix_chars long, middle_chars long, frames array<binary>")


@F.arrow_udf(StringType())
def text_of(frames: pa.Array) -> pa.Array:
    """The text in a column of frames."""
    return pa.array([b"".join(FramedText(row).read()).decode("utf-8", "replace")
                     for row in frames.to_pylist()], pa.string())


def _sha256(parts: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


@F.arrow_udf(StructType([StructField("output", StringType()), StructField("restored", StringType())]))
def _digests(frames: pa.Array, forms: pa.Array) -> pa.Array:
    rows = list(zip(frames.to_pylist(), forms.to_pylist()))
    return pa.StructArray.from_arrays(
        [pa.array([_sha256(FramedText(row).read()) for row, _ in rows], pa.string()),
         pa.array([_sha256(restored(row, form)) for row, form in rows], pa.string())],
        names=["output", "restored"])


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """Form and part sizes of every document's fill-in-the-middle text, with
    the digests of that text and of the one restored from it."""
    filled = fill_in_middle(frame_texts(read_table(spark, base, "documents")))
    return filled.withColumn("sha256", _digests("frames", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.col("sha256.output").alias("output_sha256"), F.col("sha256.restored").alias("restored_sha256"))
