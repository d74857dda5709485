"""Queries and jobs over the review tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables
it needs from ``tables_dir`` (``reviews.parquet``, ``products.parquet``,
``domain_pairs.parquet``) and returns a DataFrame.  Jobs also write their
datasets, by default under the session's checkpoint directory.
"""
