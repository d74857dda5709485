"""recprep: cross-domain recommender training data on Spark.

Plain DataFrame-to-DataFrame operators that turn product reviews of two
domains (for example Books and Music) into the inputs of a cross-domain
graph recommender: positive interactions, dense cross-domain baskets,
gap-free indexes, reproducible folds and negative samples, training
triples, item and user co-occurrence graphs, and profiling statistics.

Everything runs as Spark SQL plans (no Python UDFs, no RDDs); the caller
owns the SparkSession.
"""

from recprep.domains import BOOKS, MUSIC, Domain, side

__all__ = ["BOOKS", "MUSIC", "Domain", "side"]
