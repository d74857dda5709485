"""From raw documents to token ids for training: five stages, each saved before the next one reads it.

Toxic documents go, text that an earlier document holds already goes, one
document of each group of near copies stays, the sources are mixed to their
target weights, and what is left is encoded.

Every stage keeps the columns of ``documents``, whatever others there are.
Rows with a null text or without an id pass the first stages unchanged, and
repeated rows with one id count as one document when copies are looked for.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm import bpe, line_dedup, minhash, mixing, toxicity
from recprep.llm.arrow import tokenizer_path
from recprep.sources.stages import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half, learned from ``labels``."""
    model = toxicity.fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(spark, model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the blocks that an earlier document has too; documents of which nothing is left go."""
    count = "removed_lines"
    while count in docs.columns:
        count += "_"
    cleaned = line_dedup.dedupe_lines(docs, count=count)
    cleaned = cleaned.where((F.col(count) == 0) | (F.trim("text") != ""))
    length = F.when(F.col(count) == 0, F.col("n_chars")).otherwise(F.length("text").cast("bigint"))
    return cleaned.withColumn("n_chars", length).select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; repeats are repeated rows."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_path(None, "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
