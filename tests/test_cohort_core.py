"""The iterative cohort core against a direct fixed-point loop in Python."""

from __future__ import annotations

from recprep.domains import BOOKS, MUSIC
from recprep.operators.cohort import iterative_core
from recprep.operators.interactions import positive_pairs
from tests.conftest import tables_dir


def brute_force(pairs, thresholds, bounds):
    pairs = set(pairs)
    while True:
        users_per_item = {}
        for c, u, p in pairs:
            users_per_item.setdefault((c, p), set()).add(u)
        kept = {(c, u, p) for c, u, p in pairs if len(users_per_item[(c, p)]) >= thresholds[c]}
        per_user = {}
        for c, u, p in kept:
            per_user.setdefault(u, {"Books": 0, "Music": 0})[c] += 1
        ok = {
            u
            for u, n in per_user.items()
            if all(max(bounds[c][0], 1) <= n[c] <= bounds[c][1] for c in ("Books", "Music"))
        }
        nxt = {(c, u, p) for c, u, p in kept if u in ok}
        if nxt == pairs:
            return pairs
        pairs = nxt


def test_iterative_core(spark):
    reviews = spark.read.parquet(f"{tables_dir('sf0.01')}/reviews.parquet")
    pairs = positive_pairs(reviews, ["Books", "Music"])
    thresholds = {"Books": 3, "Music": 2}
    bounds = {"Books": (3, 30), "Music": (2, 20)}
    got = iterative_core(pairs, BOOKS, MUSIC, 3, 2, bounds["Books"], bounds["Music"]).collect()
    want = brute_force([tuple(r) for r in pairs.collect()], thresholds, bounds)
    users = {}
    for c, u, p in want:
        users.setdefault(u, {"Books": [], "Music": []})[c].append(p)
    assert {r.customer_id: (list(r.book_ids), list(r.music_ids)) for r in got} == {
        u: (sorted(v["Books"]), sorted(v["Music"])) for u, v in users.items()
    }
    assert len(got) > 0
