"""Prepares a document corpus for training: filters, deduplicates, cleans, mixes and encodes it.

Each stage is a function of the session, the documents its predecessor kept, and the folder with the other tables. Its
result is written as Parquet and read again for the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.byte_pairs import decode_tokens, encode_texts, load_ranks
from caseflow.llm.mixing import mix_sources
from caseflow.llm.personal_data import sanitise
from caseflow.llm.queries import RANK_FILE, SOURCE_WEIGHTS, TOXIC_AT, read_table
from caseflow.llm.shingle_join import join_similar_texts
from caseflow.llm.toxicity import train_toxicity
from caseflow.session import small_batches, work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not call toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).where(F.col("score") < TOXIC_AT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts: the one with the smallest id, or any if none has an id.

    Documents are told apart by id and text together. Different texts under one id, or without an id, are so judged each
    by itself, and rows that repeat both id and text count as one document.
    """
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    groups = join_similar_texts(keyed.select("_key", "text"), "_key").select("_key", "component_id").distinct()
    ids = keyed.select("_key", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = groups.join(ids, "_key").groupBy("component_id").agg(F.min_by("_key", order).alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")


def clean_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without personal data and the words that reveal it; ``n_chars``, if there, counts the new text."""
    cleaned = sanitise(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, some of them repeated, so that sources stand in their target proportions."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with a check that they decode to its text.

    The ids are stored before they are decoded, so that a task never feeds two Python workers at once, and each text goes
    with its digest, so that it need not pass through them as a whole a second time. Words and ids of a text take several
    times its size, so both steps pass them to Python in small batches, and the result is stored while these hold.
    """
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    texts = docs.select("doc_id", "source", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    path = f"{work_root(spark)}/tokens-{uuid.uuid4().hex}"
    exact = F.sha2("decoded", 256) == F.col("digest")
    with small_batches(spark):
        encode_texts(texts, ranks, keep_text=False).write.parquet(f"{path}/encoded")
        decoded = decode_tokens(spark.read.parquet(f"{path}/encoded"), ranks)
        checked = decoded.select("doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), exact.alias("decodes"))
        checked.write.parquet(f"{path}/checked")
    return spark.read.parquet(f"{path}/checked")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", clean_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``; returns the encoded mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
