"""Column layout of a domain (product category) inside baskets and samples.

A basket row carries, per domain, an array of raw item ids, its size, the
matching dictionary indexes and the sampled negatives.  The column names of
the Books/Music layout are the ones downstream training code expects; other
pairs use neutral ``source_*`` / ``target_*`` names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Domain:
    """Names the columns one domain occupies in basket-shaped DataFrames."""

    category: str  # value of product_category
    ids: str  # array<string> of raw product ids
    count: str  # int, size of ``ids``
    indexes: str  # array<int> of dictionary indexes, aligned with ``ids``
    negatives: str  # array<bigint> of sampled negative indexes
    label: str  # short lower-case name, used in hash purposes and outputs


BOOKS = Domain("Books", "book_ids", "books_count", "book_id_indexes", "negative_books", "books")
MUSIC = Domain("Music", "music_ids", "music_count", "music_id_indexes", "negative_music", "music")


def side(role: str, category: str) -> Domain:
    """Neutral layout for one side (``source`` or ``target``) of a domain pair."""
    return Domain(
        category,
        f"{role}_ids",
        f"{role}_count",
        f"{role}_id_indexes",
        f"{role}_negatives",
        role,
    )
