"""Fill-in-the-middle texts against plain Python, on made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import re

import pytest

from recprep.llm import fill_middle as fim

TEXTS = [
    None,
    "",
    "a",
    "\n",
    "one run of words, é and 𝄞!\nand\x00more",
    "x" * 300,
    "ab1" * 90,
    "holds <P> already",
    "half a mark <P and S> and <",
    "<<<" * 40,
    "é" * 130,
    "word " * 3000,
]


def whole(text: fim.FramedText) -> str:
    return "".join(fim.read(text, 0, text.chars))


@pytest.mark.parametrize("size", [1, 2, 7, 1 << 16])
def test_frames_keep_positions_units_and_marks(size):
    for text in TEXTS:
        text = (text or "")[:400]
        framed = fim.pack([text[:5], text[5:]], size)
        units = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text, re.S)]
        assert (framed.chars, framed.units, whole(framed)) == (len(text), len(units), text)
        assert [fim.position(framed, k) for k in range(len(units) + 2)] == [*units, len(text), len(text)]
        assert "".join(fim.read(framed, 3, 11)) == text[3:11]
        assert [at for at, _ in fim.marks(framed)] == [m.start() for m in re.finditer("<[PSM]>", text)]


def expected(doc_id, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    spm = h[3] % 100 < 20
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_rearranged_and_put_together_again(spark):
    rows = [(i, t, "extra", "extra") for i, t in enumerate(TEXTS * 12)] + [(None, "no id", "", ""), (1, "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, frames string, n string")
    framed = fim.framed_texts(docs, 50)
    want = sorted((str(i), *map(str, expected(i, t or ""))) for i, t, *_ in rows)
    assert sorted(tuple(map(str, r)) for r in fim.fill_in_middle(framed).collect()) == want
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    digests = sorted((str(r.doc_id), r.form, r.output_sha256, r.restored_sha256) for r in fim.fill_in_middle_digests(framed).collect())
    assert digests == sorted((str(i), e[1], sha(e[4]), sha(t or "")) for i, t, *_ in rows for e in [expected(i, t or "")])
    assert fim.fill_in_middle_digests(fim.framed_texts(docs.limit(0))).count() == 0
