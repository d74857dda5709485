"""The disliked-negative report against a direct count over the same samples."""

from __future__ import annotations

from recprep.plans import training
from tests.conftest import tables_dir


def test_negative_collision_rate(spark):
    where = tables_dir("sf0.01")
    got = {r.product_category: (r.negatives, r.disliked_negatives) for r in training.negative_collision_rate(spark, where).collect()}
    indexed, samples = training.sampled(spark, where)
    code = {}
    for r in indexed.collect():
        for cat, ids, idx in (("Books", r.book_ids, r.book_id_indexes), ("Music", r.music_ids, r.music_id_indexes)):
            code.update({(cat, i): x for i, x in zip(ids, idx)})
    disliked = set()
    for r in spark.read.parquet(f"{where}/reviews.parquet").collect():
        if r.star_rating is not None and r.star_rating <= 3 and r.customer_id and (r.product_category, r.product_id) in code:
            disliked.add((r.product_category, r.customer_id, code[(r.product_category, r.product_id)]))
    want = {"Books": [0, 0], "Music": [0, 0]}
    for r in samples.collect():
        for cat, negs in (("Books", r.negative_books), ("Music", r.negative_music)):
            for x in negs:
                want[cat][0] += 1
                want[cat][1] += (cat, r.customer_id, x) in disliked
    assert got == {k: tuple(v) for k, v in want.items()}
