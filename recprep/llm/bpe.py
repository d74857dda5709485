"""Byte-pair encoding and decoding with a contiguous array of ranks.

A word is held as the boundaries of its parts, with the merge rank of every
pair of neighbours in an array beside them.  Encoding scans that array for
its minimum, deletes the boundary there and refreshes the ranks of the two
new neighbours, until no pair can merge.  A scan of a short word is cheaper
than any queue; very long words use a heap, with the same result.

The vocabulary file is one of the public JSON tokenizers with word ends:
texts are composed (NFC), lower-cased and split into letters, digits and
signs; white space is dropped.  Ids and decoded texts are those of the
library that the file is made for, but for letters that are newer than the
library's Unicode tables.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from recprep.llm.arrow import map_slices, tokenizer_path

SHORT_WORD = 64
NONE = 1 << 60
MEMO_PIECES = 150_000
MEMO_WORDS = 20_000
SPACE = r"\t-\r\x20\x85\xa0  -     　"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable bytes for themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_short(parts: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge by scanning the rank array; ``ranks`` maps a pair of ids to (rank, merged id)."""
    pairs = [ranks.get(p, (NONE, 0)) for p in zip(parts, parts[1:], strict=False)]
    while pairs:
        best = min(pairs)
        if best[0] == NONE:
            break
        at = pairs.index(best)
        parts[at] = best[1]
        del parts[at + 1], pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get((best[1], parts[at + 1]), (NONE, 0))
        if at:
            pairs[at - 1] = ranks.get((parts[at - 1], best[1]), (NONE, 0))
    return parts


def merge_long(parts: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The same merges for words of any length: a heap of pairs over a linked list of parts."""
    after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
    heap = [(ranks[p][0], i, *p) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in ranks]
    heapq.heapify(heap)
    alive = [True] * len(parts)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if not alive[i] or j >= len(parts) or parts[i] != left or parts[j] != right:
            continue
        parts[i], alive[j], after[i] = ranks[left, right][1], False, after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for a in (before[i], i):
            if a >= 0 and (b := after[a]) < len(parts) and (parts[a], parts[b]) in ranks:
                heapq.heappush(heap, (ranks[parts[a], parts[b]][0], a, parts[a], parts[b]))
    return [p for p, keep in zip(parts, alive, strict=True) if keep]


class Memo:
    """Results for short words seen lately.

    When ``recent`` is full it becomes the older half and the half before it is
    dropped, so frequent words stay while memory is bounded.
    """

    def __init__(self, size: int, compute: Callable[[str], tuple[bytes, str]]) -> None:
        self.size, self.compute = size, compute
        self.recent: dict[str, tuple[bytes, str]] = {}
        self.older: dict[str, tuple[bytes, str]] = {}

    def find(self, word: str) -> tuple[bytes, str]:
        """The result for a word that is not in ``recent``."""
        got = self.older.get(word) or self.compute(word)
        if len(word) <= SHORT_WORD:
            if len(self.recent) >= self.size:
                self.older = dict(self.recent)
                self.recent.clear()
            self.recent[word] = got
        return got


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        letters = byte_letters()
        end = model["end_of_word_suffix"]
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        self.is_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", SPACE))
        self.known = Memo(MEMO_WORDS, lambda word: self._result(self.word(word)))
        self.pieces = Memo(MEMO_PIECES, self.piece)

    def word(self, word: str) -> list[int]:
        raw = word.encode("utf-8", "replace")
        parts = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
        return (merge_short if len(parts) <= SHORT_WORD else merge_long)(parts, self.ranks)

    def _result(self, ids: list[int]) -> tuple[bytes, str]:
        return np.array(ids, "<u4").tobytes(), " ".join([self.tokens[i] for i in ids])

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        if not text.isascii():
            # Each letter is lowered for itself: a sigma at the end of a word is no exception.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known = self.known.recent
        return [known.get(word) or self.known.find(word) for word in self.words.findall(text.lower())]

    def piece(self, text: str) -> tuple[bytes, str]:
        """Ids (little-endian, four bytes each) and decoded text of a text; special strings become their tokens."""
        out, at = [], 0
        for special in self.is_special.finditer(text):
            out += self._plain(text[at : special.start()])
            out.append(self._result([self.special[special[0]]]))
            at = special.end()
        out += self._plain(text[at:])
        return b"".join([x[0] for x in out]), " ".join([x[1] for x in out])

    def encode(self, text: str) -> tuple[bytes, str]:
        """As ``piece``, for a whole text: what stands between two spaces is encoded once and remembered."""
        ids, decoded, pieces = [], [], self.pieces.recent
        for part in text.split(" "):
            got = pieces.get(part) or self.pieces.find(part)
            if got[0]:
                ids.append(got[0])
                decoded.append(got[1])
        return b"".join(ids), " ".join(decoded)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids: tokens joined by spaces, word ends kept, special tokens included."""
        return " ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: token ids and the text they decode to.

    Null and empty texts have no ids and decode to an empty text.  Repeated
    rows are encoded each for itself; columns other than ``doc_id`` and
    ``text`` are ignored.
    """

    def work(batch: pa.RecordBatch, bpe: WordBpe) -> dict:
        found = [bpe.encode(t or "") for t in batch["text"].to_pylist()]
        ends = np.cumsum([0, *[len(ids) // 4 for ids, _ in found]]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join([f[0] for f in found]), "<i4"))
        decoded = pa.array([f[1] for f in found], pa.string())
        return {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), ids), "decoded": decoded}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), work, f"doc_id {kind}, ids array<int>, decoded string", lambda: WordBpe(path))


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: the encoding of each text as digests.

    The texts are encoded as by ``encode_documents``; digests are taken in the
    same task, so that ids and decoded texts of the corpus are not moved.
    """

    def work(batch: pa.RecordBatch, bpe: WordBpe) -> dict:
        counts, ids_sha, text_sha = [], [], []
        for text in batch["text"].to_pylist():
            ids, decoded = bpe.encode(text or "")
            counts.append(len(ids) // 4)
            ids_sha.append(hashlib.sha256(ids).hexdigest())
            text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
        digests = {"ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(text_sha, pa.string())}
        return {"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()), **digests}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(docs.select("doc_id", "text"), work, schema, lambda: WordBpe(path))


def bpe_roundtrip(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return encoded_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(tokenizers, "word_bpe_49k.json"))
