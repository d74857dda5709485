"""Column expressions shared by the operators."""

from recprep.functions.hashing import keyed_hash, uniform_fold

__all__ = ["keyed_hash", "uniform_fold"]
