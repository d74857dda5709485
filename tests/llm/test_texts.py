"""Text operators against plain Python over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recprep.llm import bpe, joining, line_dedup, minhash, mixing, quality, substring_dedup, token_counts, toxicity
from recprep.llm.arrow import tokenizer_path
from tests.llm.union import Union

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, ids string, size int"


def made_up_texts() -> list:
    """Invented words in random order, with copies, near copies and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(40)]
    for t in texts[:15]:
        w = t.split(" ")
        w[rng.randrange(len(w))] = "Changed"
        texts += [t.upper(), " ".join(w), "new start here " + t + "\nand an end"]
    return texts + [None, "", " \n\t", "one", "ONE", "a b", "a b", "x" * 50_000, "word " * 30_000, "tab\tand\x0bline\nend\x1f"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "s1", "s2", "é"][i % 4], "extra", 1) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(None, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


SPECIAL = ["It's <|endoftext|>here<|startoftext|>", "ΣΑΣ Σ İ ﬁ ½ ３", "a\x1cb\x85c\xa0d  e", "👩‍👩‍👧 ok!!!???", "ab" * 700]


def test_encoding_matches_the_library(tokenizer, path):
    own = bpe.WordBpe(path)
    for text in [*SPECIAL, *[t or "" for t in made_up_texts()]]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed, decoded = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert decoded == own.decode(packed) == tokenizer.decode(ids, skip_special_tokens=False)


def test_short_and_long_merges_agree(path):
    own = bpe.WordBpe(path)
    for word in ("international", "ababababab", "aaaaaaaa", "thethethe"):
        parts = [own.inner[b] for b in word.encode()]
        assert bpe.merge_short(list(parts), own.ranks) == bpe.merge_long(list(parts), own.ranks)


def test_encoded_documents(docs, rows, tokenizer, path):
    got = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    for i, text, *_ in rows:
        assert got[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_digests_of_the_encoding(docs, rows, tokenizer, path):
    got = {r.doc_id: tuple(r)[1:] for r in bpe.encoded_digests(docs, path).collect()}
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        packed = b"".join(t.to_bytes(4, "little") for t in ids)
        assert got[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_token_counts(docs, rows, tokenizer, path):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048)


def test_chunks_resynchronise_and_widen(tokenizer):
    texts = [" ".join(t for t in made_up_texts()[:60] if t), "x" * 3000 + " a b c d" * 40, "y" * 5000]
    for text in texts:
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_chunked(tokenizer, text, 500, 40) == n


def shingles(text, k):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


@pytest.mark.parametrize(("words", "block"), [(4, 1024), (5, 2)])
def test_near_duplicates(docs, rows, words, block, monkeypatch):
    monkeypatch.setattr(joining, "BLOCK", block)
    sets = {i: shingles(t, words) for i, t, *_ in rows}
    groups = Union(sets)
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                groups.join(a, b)
    got = minhash.near_duplicates(docs, words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), groups.find(i), groups.find(i) == i) for i, s in sets.items()
    }


def placed_group(spark, texts):
    """The texts as one group of documents that no link has joined yet."""
    rows = []
    for i, s in enumerate(minhash.shingle_sets(pa.array(texts), 5)):
        rows.append((0, i, i, len(s), minhash.packed_bits(minhash.minima(s)).tolist(), texts[i]))
    return spark.createDataFrame(rows, "group long, node long, component long, n_shingles long, bits array<long>, text string")


def test_links_are_found_among_documents_that_differ_from_their_leader(spark):
    texts = []
    for i in range(30):
        words = [f"w{i}x{k}" for k in range(444)]
        # Both hold 360 shingles of their 440, so 82% are shared; the third document shares nothing.
        texts += [" ".join(words[:404]), " ".join(words[40:]), " ".join(f"o{i}x{k}" for k in range(404))]
    found = joining.joining_links(placed_group(spark, texts), minhash._likely(0.8 - minhash.MARGIN), 5, 80).collect()
    assert sorted((r.src, r.dst) for r in found) == [(i, i + 1) for i in range(0, 90, 3)]


@pytest.mark.parametrize(("block", "most"), [(1024, 199), (64, 2000)])
def test_a_large_group_of_near_copies_returns_fewer_links_than_members(spark, monkeypatch, block, most):
    monkeypatch.setattr(joining, "BLOCK", block)
    rng = random.Random(9)
    texts = []
    for _ in range(200):
        words = [f"w{k}" for k in range(300)]
        words[rng.randrange(300)] = words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    links = joining.joining_links(placed_group(spark, texts), minhash._likely(0.8 - minhash.MARGIN), 5, 80).collect()
    assert 199 <= len(links) <= most
    groups = Union(range(200))
    for r in links:
        groups.join(r.src, r.dst)
    assert {groups.find(i) for i in range(200)} == {0}


@pytest.mark.parametrize("bits", [64, 6])
def test_substring_dedup(docs, rows, bits):
    # With few bits, unequal windows share hashes all the time.
    first = {}
    got = {r.doc_id: r for r in substring_dedup.dedupe_substrings(docs, mask=(1 << bits) - 1).collect()}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        keep = [True] * len(w)
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j : j + 13]), i) < i:
                keep[j : j + 13] = [False] * 13
        assert got[i].text == " ".join(x for x, k in zip(w, keep, strict=True) if k)
        assert (got[i].n_words, got[i].n_removed) == (len(w), keep.count(False))


def test_line_dedup_removes_common_blocks_from_the_later_document(spark):
    a = "first line of the shared part\nsecond line of the shared part\nshort"
    rows = [
        (1, f"only the first has this line\n{a}", "s"),
        (2, f"{a}\nonly the second has this line", "s"),
        (3, "short", "s"),
        (4, None, "s"),
        (5, "", "s"),
        (None, a, "s"),
    ]
    got = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string, removed string"))
    texts = {r.doc_id: (r.text, r.removed_lines, r.removed) for r in got.collect()}
    assert texts == {
        1: (rows[0][1], 0, "s"),
        2: ("only the second has this line", 3, "s"),
        3: ("short", 0, "s"),
        4: (None, 0, "s"),
        5: ("", 0, "s"),
        None: (a, 0, "s"),
    }


def test_line_dedup_removes_a_line_that_very_many_documents_hold(spark):
    rows = [(i, f"words of document {i} alone\none line that all of them hold") for i in range(150)]
    got = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}


def test_line_dedup_finds_copies_whose_lines_stand_in_another_order_before(spark):
    a, b, c = ("a line of five words", "another line of five words", "a third line of five words")
    rows = [(1, f"{b}\n{a}"), (2, f"{a}\n{b}"), (3, f"{a}\n{b}"), (4, f"{c}\n{a}\n{b}"), (5, f"{a}\n{b}\nshort")]
    got = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in got}
    # The second document has one of two lines left: no order holds both.
    assert texts.pop(2) in (a, b)
    assert texts == {1: rows[0][1], 3: "", 4: c, 5: "short"}


def test_line_dedup_empties_every_copy_of_an_earlier_text(spark):
    rng = random.Random(12)
    lines = [f"line number {i} of the set" for i in range(12)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 8))) for _ in range(60)]
    rows = list(enumerate(texts + rng.sample(texts, 30)))
    got = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.text == "" for r in got if r.doc_id >= 60)
    first = {}
    for i, text in rows:
        assert text in first or text == first.setdefault(text, text)
    kept = {r.doc_id: r.text for r in got}
    for i, text in rows:
        # What is left is a selection of the text's lines, in order, and none is left out that no earlier document has.
        rest = iter(text.split("\n"))
        assert not kept[i] or all(line in rest for line in kept[i].split("\n"))
        earlier = {line for _, t in rows[:i] for line in t.split("\n")}
        assert all(line in kept[i].split("\n") for line in text.split("\n") if line not in earlier)


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i % 40, f"some words of document {i % 37}\nand one line they all have " + "w " * (i % 9), "s" if i % 3 else None, i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n long")
    for name in ("score", "removed_lines", "copies", "__id", "size", "row", "gone", "with.dot"):
        docs = docs.withColumn(name, F.col("n"))
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    import corpus_pipeline

    names = [n for n, _ in corpus_pipeline.STAGES]
    for stage in ("line dedup", "near copies", "source mix"):
        found = corpus_pipeline.STAGES[names.index(stage)][1](spark, docs, "")
        assert found.columns == docs.columns and all(r.n == r.score == r.removed_lines == r["__id"] for r in found.collect())
    assert mixing.mixed_documents(docs).count() == mixing.mix_copies(docs).agg(F.sum("copies")).first()[0]


def test_patience_alignment_keeps_order():
    assert line_dedup.common_blocks([1, 2, 3, 4, 9], [4, 1, 2, 7, 3]) == [1, 2, 4]
    assert line_dedup.common_blocks([5, 5, 1, 5], [5, 1, 5, 5]) == [0, 1, 2]
    assert line_dedup.common_blocks([], [1]) == []


def test_alignment_of_lines_that_occur_more_than_once():
    doubled = [1, 2, 3, 1, 2, 3]
    assert line_dedup.common_blocks(doubled, doubled) == [0, 1, 2, 3, 4, 5]
    assert line_dedup.common_blocks([7, 1, 1, 8, 9], [7, 5, 1, 6, 1, 9]) == [0, 2, 4, 5]
    # A short line alone in a gap stays.
    assert line_dedup.common_blocks([7, 4, 0, 5, 0, 9], [7, 3, 0, 6, 0, 2, 9], [7, 3, 6, 2, 9]) == [0, 6]


def test_line_dedup_empties_a_copy_made_of_doubled_lines(spark):
    text = "\n".join(["one line that the text holds twice", "another line that it holds twice"] * 2)
    got = line_dedup.dedupe_lines(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {1: (text, 0), 2: ("", 4)}


def test_source_mix(docs, rows):
    got = mixing.mix_copies(docs).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == [(i, len(WORD.findall(t or ""))) for i, t, *_ in rows]
    assert all(0 <= r.copies <= 3 for r in got)
    names = ["s1", "s2", "é", None]
    sizes = {s: sum(r["size"] for r in got if r.source == s) for s in names}
    weights, left, capped = dict(zip(names, (1, 2, 3, 1), strict=True)), sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        share = {s: (left - sum(capped.values())) * weights[s] / sum(weights[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            break
        capped |= {s: 3.0 * sizes[s] for s in over}
    for r in got:
        assert r.target == pytest.approx((capped | share)[r.source])
    again = mixing.mix_copies(docs.repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), f"s{i % 5 if i % 3 else 0}") for i in range(3000)]
    got = mixing.mix_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 30 for r in taken.collect())


# Made-up documents: "zork" and the stem "blarg" stand for offensive words.
def offensive(rng, bad):
    words = [rng.choice(["the", "cat", "dog", "sun", "is", "on", "a", "hill"]) for _ in range(40)]
    if bad:
        words[rng.randrange(40)] = rng.choice(["zork", "blargish", "blarged", "blarging"])
    return "".join(w + (". " if k % 8 == 7 else " ") for k, w in enumerate(words))


def test_toxicity_finds_documents_and_sentences():
    rng = random.Random(5)
    labels = np.array([i % 4 == 0 for i in range(600)], int)
    model = toxicity.fit([offensive(rng, y) for y in labels], labels)
    fresh = [offensive(rng, y) for y in labels]
    scores = toxicity.score_column(model, pa.array([*fresh, None, ""]))
    assert ((scores[:-2] >= 0.5) == labels).mean() > 0.98
    assert scores[-2:].tolist() == [0, 0]
    found = [s for t, y in zip(fresh, labels, strict=True) if y for s, _ in toxicity.offending_sentences(model, t)]
    assert len(found) > 140 and all("zork" in s or "blarg" in s for s in found)


def test_offending_sentences_of_a_table(spark):
    rng = random.Random(5)
    labels = np.array([i % 4 == 0 for i in range(600)], int)
    model = toxicity.fit([offensive(rng, y) for y in labels], labels)
    texts = [offensive(rng, i < 5) for i in range(10)] + [None, "", "the cat. " * 20_000 + "a zork is here. the sun"]
    found = toxicity.toxic_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {*range(5), 12} >= {r.doc_id for r in found} >= {12} and len(found) >= 5
    assert all(r.place == 0 and re.search("zork|blarg", r.sentence) and r.score >= 0.5 for r in found)


def test_quality_tells_repetition_and_noise_from_text():
    rng = random.Random(6)
    good = [offensive(rng, False) for _ in range(200)]
    bad = [f"{''.join(rng.choices('acdehilnostu', k=5))} " * 40 if i % 2 else offensive(rng, False).upper().replace(" ", "!! ") for i in range(200)]
    labels = np.repeat([1, 0], 200)
    table = quality.fit([*good, *bad], labels)
    scores = quality.score_column(table, pa.array(["the sun is on a hill. a cat is on the dog", "other " * 50, None]))
    assert scores[0] > 0.5 > scores[1] and scores[2] == 0


def test_classifiers_without_labels(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"), F.lit(1).alias("quality"))
    model = toxicity.fit_from_labels(docs, labels)
    assert {r.score for r in docs.select(toxicity.toxicity_score(docs.sparkSession, model).alias("score")).collect()} == {0.0}
    table = quality.fit_from_labels(docs, labels)
    assert {r.score for r in quality.score_documents(docs, table).collect()} == {0.5}


def test_labels_of_held_out_documents_are_not_learned(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, offensive(rng, i % 4 == 0) if i % 9 else None, "s") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = []
    for flipped in (0, 1):
        labels = []
        for i, *_ in rows:
            y, held = int(i % 4 == 0), zlib.crc32(str(i).encode())
            labels.append((i, y ^ (flipped & (held % 3 == 1)), y ^ (flipped & (held % 5 == 0))))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        toxic, good = toxicity.document_toxicity(spark, str(tmp_path)).collect(), quality.document_quality(spark, str(tmp_path)).collect()
        assert {r.doc_id for r in toxic if r.held_out} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
        assert {r.doc_id for r in good if r.held_out} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 3 == 1}
        found.append((sorted(toxic), sorted(good)))
    assert found[0] == found[1]


def test_empty_tables(spark, path):
    none = spark.createDataFrame([], SCHEMA)
    for found in (
        bpe.encode_documents(none, path),
        token_counts.count_tokens(none, path),
        minhash.near_duplicates(none),
        substring_dedup.dedupe_substrings(none),
        line_dedup.dedupe_lines(none),
        mixing.mix_copies(none),
        mixing.mixed_documents(none),
    ):
        assert found.count() == 0


def test_pipeline_on_odd_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0
