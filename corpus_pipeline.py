"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, data_dir). ``run`` writes its result as Parquet to
the shared checkpoint folder and gives it to the next stage, so that a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.llm import bpe, mixing, near_duplicates, personal_data, toxicity
from filingframe.llm.queries import REJECTED, held_out
from filingframe.llm.storage import read, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    lexicon = toxicity.learn_lexicon(docs, read(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_texts(docs, lexicon).where(F.col("score") < REJECTED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    A row is known by its id and its text, so rows that repeat both count once, and two texts that
    share an id are judged each for itself. A row without an id, or with one that is negative or
    above 2**40, is known by its text; its key is higher than any other, so that a copy with an id stays rather than it.
    """
    text, doc_id = F.xxhash64("text"), F.col("doc_id").cast("bigint")
    both = F.shiftleft(doc_id, 22).bitwiseOR(text.bitwiseAND((1 << 22) - 1))
    alone = text.bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "text", F.when(doc_id.between(0, (1 << 40) - 1), both).otherwise(alone).alias("key"))
    groups = near_duplicates.near_duplicates(keyed, id_column="key")
    kept = keyed.join(groups.where("not kept").select("key"), "key", "left_anti")
    return kept.withColumn("text", F.xxhash64("text")).dropDuplicates(["key", "text"]).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mixing.mix_sources(docs).where("times > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte at which each token begins."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.read_ranks()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_weight),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
