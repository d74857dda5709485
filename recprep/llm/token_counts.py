"""Token counts of texts of any length, by resynchronising overlapping chunks.

A tokenizer library encodes a huge document slowly and with much memory.
Here such a document is encoded in chunks that overlap.  Two neighbouring
chunks are spliced at a boundary that both encodings prove stable: a single
space between two words in the overlap, at which both have a token edge, with
equal tokens on either side.  If an overlap has no such boundary it is
widened, up to the end of the document if need be, so the count is always the
one of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices, tokenizer_path

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
CONTEXT = 3
MEMO_PIECES = 1_000_000
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _encode(tokenizer, text: str, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and (start, end) positions in the document of the tokens of a chunk that starts at ``at``."""
    got = tokenizer.encode(text, add_special_tokens=False)
    return np.array(got.ids, np.int64), np.array(got.offsets, np.int64).reshape(-1, 2) + at


def _splice(text: str, left: tuple, right: tuple, begin: int, stop: int) -> tuple[int, int] | None:
    """Tokens of ``left`` before a stable boundary in ``begin..stop``, and of ``right`` before it."""
    for space in _BETWEEN_WORDS.finditer(text, begin, stop):
        edge, cut = space.start(), []
        for _, spans in (left, right):
            k = int(np.searchsorted(spans[:, 0], edge))
            cut.append(k if not k or spans[k - 1, 1] <= edge else -1)
        i, j = cut
        if min(i, j) < CONTEXT or i + CONTEXT > len(left[0]) or j + CONTEXT > len(right[0]):
            continue
        if (left[0][i - CONTEXT : i + CONTEXT] == right[0][j - CONTEXT : j + CONTEXT]).all() and (
            left[1][i - CONTEXT : i + CONTEXT] == right[1][j - CONTEXT : j + CONTEXT]
        ).all():
            return i, j
    return None


def count_chunked(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a whole text, encoded in chunks."""
    at, skip, total = 0, 0, 0
    left = _encode(tokenizer, text[: chunk + overlap], 0)
    stop = min(len(text), chunk + overlap)
    while stop < len(text):
        begin, width = at + chunk, overlap
        while True:
            right = _encode(tokenizer, text[begin : begin + chunk + overlap], begin)
            found = _splice(text, left, right, begin, stop)
            if found or stop == len(text):
                break
            width *= 2
            stop = min(len(text), begin + width)
            left = _encode(tokenizer, text[at:stop], at)
        if not found:
            break
        total += found[0] - skip
        at, skip, left = begin, found[1], right
        stop = min(len(text), begin + chunk + overlap)
    return total + len(left[0]) - skip


class Counter:
    """Counts tokens with one tokenizer of the ``tokenizers`` library, remembering a bounded number of words."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Where spaces leave no trace, the text between two of them has its own tokens.
        self.separable = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in (" ", "a b")] == [
            [],
            sum((self.tokenizer.encode(t, add_special_tokens=False).ids for t in "ab"), []),
        ]
        self.known: dict[str, int] = {}

    def _sizes(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, texts: list[str]) -> np.ndarray:
        known = self.known
        if len(known) + len(texts) > MEMO_PIECES:
            known.clear()
        new = [t for t in texts if t not in known]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            known.update(zip(part, self._sizes(part), strict=True))
        return np.fromiter(map(known.__getitem__, texts), np.int64, len(texts))

    def counts(self, column: pa.Array, chunk: int = CHUNK_CHARS) -> np.ndarray:
        column = column.cast(pa.large_string()).fill_null("")
        out = np.zeros(len(column), np.int64)
        huge = pc.greater(pc.utf8_length(column), chunk).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(huge):
            out[i] = count_chunked(self.tokenizer, column[int(i)].as_py(), chunk)
        rest = np.flatnonzero(~huge)
        texts = column.take(pa.array(rest))
        if not self.separable:
            out[rest] = self._sizes(texts.to_pylist())
            return out
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        sizes = self.pieces(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        out[rest] = np.diff(total[np.concatenate([[0], ends]).astype(np.int64)])
        return out


@lru_cache(maxsize=2)
def load(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Null texts count as empty: no bytes and no tokens.  Repeated rows are
    counted each for itself; columns other than ``doc_id`` and ``text`` are
    ignored.
    """

    def work(batch: pa.RecordBatch) -> dict:
        text = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(text.cast(pa.large_string()).fill_null("")).cast(pa.int64()),
            "n_tokens": pa.array(load(path).counts(text)),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = map_slices(docs.select("doc_id", "text"), work, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(tokenizers, "word_bpe_49k.json"))
