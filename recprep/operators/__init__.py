"""DataFrame operators.

- ``interactions``: positive, distinct and popular interactions; re-delivery dedupe.
- ``cohort``: per-user domain counts, dense cross-domain baskets, common users, iterative core.
- ``indexing``: gap-free 1..n indexes by range partitions and offsets.
- ``encoding``: dictionaries (fresh or extended), indexed baskets, user bins, edge lists.
- ``sampling``: negatives drawn by keyed hashing, cost proportional to the basket.
- ``training``: triples, training set, holdout, row folds, fold balance.
- ``graph``: item graphs, co-held item pairs, blocked user self-join, degrees.
- ``components``: connected components by label propagation with pointer jumping.
- ``stats`` and ``corpus``: basket and corpus profiles, popularity, catalog coverage, validation.
- ``pairs``: every configured source/target pair in one plan.
"""
