"""Fill-in-the-middle training texts from seekable compressed frames.

A text is kept as independent zstandard frames, each with the number of code
points and of units before it.  A unit is a run of the letters A-Z and a-z, or
any other single code point.  To cut a text after so many units, the frame that
holds the cut is found by those counts and only that frame is decompressed.
The parts of a rearranged text are then read frame by frame, so that a document
of any length is rearranged, hashed and put together again with one frame in
memory besides the compressed ones.

A rearranged text is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form "psm"),
or ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (form "spm").  Texts that are
empty or hold one of these marks stay as they are (form "plain"), and so does a
tenth of all others.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices

FRAME_CHARS = 1 << 16
PLAIN_PERCENT = 10
SPM_PERCENT = 20
MARK = re.compile("<[PSM]>")
ORDER = {"psm": "PSM", "spm": "SPM"}  # P prefix, M middle, S suffix
FRAMES = "array<struct<chars: bigint, units: bigint, data: binary>>"


class Frame(NamedTuple):
    chars: int  # code points before the frame
    units: int  # units that start before it
    data: bytes


class FramedText(NamedTuple):
    frames: list[Frame]
    chars: int
    units: int


@lru_cache(maxsize=1)
def _press() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def unit_starts(text: str, after_letter: bool) -> np.ndarray:
    """Positions in ``text`` at which units start; ``after_letter`` tells whether a letter comes before it."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = ((code | 32) - 97 < 26) & (code < 128)
    before = np.empty_like(letter)
    before[:1], before[1:] = after_letter, letter[:-1]
    return np.flatnonzero(~(letter & before))


def _is_letter(char: str) -> bool:
    return char.isascii() and char.isalpha()


def pack(pieces: Iterable[str], frame_chars: int = FRAME_CHARS) -> FramedText:
    """The text that ``pieces`` make up, in frames of ``frame_chars`` code points."""
    frames, chars, units, last, rest = [], 0, 0, "", ""

    def add(text: str) -> None:
        nonlocal chars, units, last
        frames.append(Frame(chars, units, _press()[0].compress(text.encode())))
        units += len(unit_starts(text, _is_letter(last)))
        chars += len(text)
        last = text[-1]

    for piece in pieces:
        rest += piece
        whole = len(rest) - len(rest) % frame_chars
        for at in range(0, whole, frame_chars):
            add(rest[at : at + frame_chars])
        rest = rest[whole:]
    if rest:
        add(rest)
    return FramedText(frames, chars, units)


def _text(frame: Frame) -> str:
    return _press()[1].decompress(frame.data).decode()


def position(text: FramedText, unit: int) -> int:
    """Code points before a unit, counted from 0, or of the whole text if it has no more units."""
    if unit >= text.units:
        return text.chars
    at = bisect_right(text.frames, unit, key=lambda f: f.units) - 1
    frame = text.frames[at]
    starts = unit_starts(_text(frame), False)
    own = (text.frames[at + 1].units if at + 1 < len(text.frames) else text.units) - frame.units
    # A run of letters that began in an earlier frame is no unit of this one.
    return frame.chars + int(starts[len(starts) - own :][unit - frame.units])


def read(text: FramedText, begin: int, end: int) -> Iterator[str]:
    """The code points ``begin`` to ``end`` in pieces; frames outside are not touched."""
    at, end = bisect_right(text.frames, begin, key=lambda f: f.chars) - 1, min(end, text.chars)
    while begin < end:
        frame = text.frames[at]
        piece = _text(frame)[begin - frame.chars : end - frame.chars]
        yield piece
        begin += len(piece)
        at += 1


def marks(text: FramedText) -> Iterator[tuple[int, str]]:
    """Position and letter of every ``<P>``, ``<S>`` and ``<M>``, also of those that lie across frames."""
    tail = ""
    for frame in text.frames:
        piece = tail + _text(frame)
        for found in MARK.finditer(piece):
            yield frame.chars - len(tail) + found.start(), found[0][1]
        tail = piece[-2:]


class Arrangement(NamedTuple):
    form: str
    prefix: int  # code points
    middle: int


def arrange(text: FramedText, key: str) -> Arrangement:
    """Form and cuts of a text, drawn from the SHA-256 of ``key``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, keep, form = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text.chars or keep % 100 >= 100 - PLAIN_PERCENT or next(marks(text), None):
        return Arrangement("plain", text.chars, 0)
    low, high = sorted((first % (text.units + 1), second % (text.units + 1)))
    prefix = position(text, low)
    return Arrangement("spm" if form % 100 < SPM_PERCENT else "psm", prefix, position(text, high) - prefix)


def rearranged(text: FramedText, how: Arrangement) -> Iterator[str]:
    """The training text, in pieces."""
    if how.form == "plain":
        yield from read(text, 0, text.chars)
        return
    cut = how.prefix + how.middle
    parts = {"P": (0, how.prefix), "M": (how.prefix, cut), "S": (cut, text.chars)}
    for letter in ORDER[how.form]:
        yield f"<{letter}>"
        yield from read(text, *parts[letter])


def restored(output: FramedText, form: str) -> Iterator[str]:
    """The original text, in pieces, from a rearranged one and its form alone."""
    if form == "plain":
        yield from read(output, 0, output.chars)
        return
    found = [*marks(output), (output.chars, "")]
    parts = {letter: (at + 3, end) for (at, letter), (end, _) in zip(found, found[1:], strict=False)}
    for letter in "PMS":
        yield from read(output, *parts[letter])


def _digest(pieces: Iterable[str]) -> str:
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.encode())
    return found.hexdigest()


def framed_texts(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``doc_id, chars, units, frames`` for every row of ``docs``: its text as compressed frames.

    Null and empty texts have no frames.  Repeated rows are framed each for
    itself; columns other than ``doc_id`` and ``text`` are ignored, and an empty
    table gives no rows.
    """

    def work(batch: pa.RecordBatch) -> dict:
        texts = [pack([t or ""], frame_chars) for t in batch["text"].to_pylist()]
        frames = [[f._asdict() for f in t.frames] for t in texts]
        kind = pa.list_(pa.struct([("chars", pa.int64()), ("units", pa.int64()), ("data", pa.binary())]))
        counts = {"chars": pa.array([t.chars for t in texts], pa.int64()), "units": pa.array([t.units for t in texts], pa.int64())}
        return {"doc_id": batch["doc_id"], **counts, "frames": pa.array(frames, kind)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), work, f"doc_id {kind}, chars long, units long, frames {FRAMES}")


def _texts(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[FramedText, Arrangement]]:
    for doc_id, chars, units, frames in zip(*(batch[c].to_pylist() for c in ("doc_id", "chars", "units", "frames")), strict=True):
        text = FramedText([Frame(**f) for f in frames], chars, units)
        yield text, arrange(text, f"{seed}:{'' if doc_id is None else doc_id}")


def _told(batch: pa.RecordBatch, hows: list[Arrangement]) -> dict:
    plain = [h.form == "plain" for h in hows]
    return {
        "doc_id": batch["doc_id"],
        "n": batch["units"],
        "form": pa.array([h.form for h in hows], pa.string()),
        "prefix_chars": pa.array([None if p else h.prefix for h, p in zip(hows, plain, strict=True)], pa.int64()),
        "middle_chars": pa.array([None if p else h.middle for h, p in zip(hows, plain, strict=True)], pa.int64()),
    }


TOLD = "n long, form string, prefix_chars long, middle_chars long"


def fill_in_middle(framed: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``framed_texts``.

    ``n`` is the number of units and ``output`` the training text.  The lengths
    of prefix and middle are null for plain texts.  Cuts depend on ``seed`` and
    ``doc_id`` alone: reruns agree, repeated ids are drawn alike, and so are
    rows without an id.
    """

    def work(batch: pa.RecordBatch) -> dict:
        found = [*_texts(batch, seed)]
        return {**_told(batch, [h for _, h in found]), "output": pa.array(["".join(rearranged(t, h)) for t, h in found], pa.string())}

    kind = framed.schema["doc_id"].dataType.simpleString()
    return map_slices(framed, work, f"doc_id {kind}, {TOLD}, output string")


def fill_in_middle_digests(framed: DataFrame, seed: int = 1) -> DataFrame:
    """As ``fill_in_middle``, with SHA-256 digests of the output and of the text put together again from it.

    Outputs are framed and hashed as they are read, never held as whole texts.
    """

    def work(batch: pa.RecordBatch) -> dict:
        hows, outputs, originals = [], [], []
        for text, how in _texts(batch, seed):
            output = pack(rearranged(text, how))
            hows.append(how)
            outputs.append(_digest(read(output, 0, output.chars)))
            originals.append(_digest(restored(output, how.form)))
        digests = {"output_sha256": pa.array(outputs, pa.string()), "restored_sha256": pa.array(originals, pa.string())}
        return {**_told(batch, hows), **digests}

    kind = framed.schema["doc_id"].dataType.simpleString()
    return map_slices(framed, work, f"doc_id {kind}, {TOLD}, output_sha256 string, restored_sha256 string")


def document_fill_in_middle(spark, folder: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle training, with digests of both texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id"), "text")
    return fill_in_middle_digests(framed_texts(docs))
