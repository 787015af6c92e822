"""The text and vector jobs as functions of (spark, root), where ``root`` is a folder with one Parquet table per input.

Each job runs its operator over a whole table and reduces the texts it makes to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.byte_pairs import decode_tokens, encode_texts, load_ranks
from caseflow.llm.language import train_languages
from caseflow.llm.mixing import mixing_shares
from caseflow.llm.nearest import nearest_vectors
from caseflow.llm.personal_data import PATTERNS, find_personal_data
from caseflow.llm.prefix_tree import build_prefix_tree, digest_ends
from caseflow.llm.quality_rules import apply_cutoffs, measure_texts, safe_cutoffs
from caseflow.llm.repeated_bytes import remove_repeated_bytes
from caseflow.llm.repeated_passages import remove_repeated_passages
from caseflow.llm.shingle_join import join_similar_texts
from caseflow.llm.similar_vectors import link_similar_vectors
from caseflow.llm.toxicity import train_toxicity
from caseflow.session import ensure_checkpoint_dir

TOXIC_AT = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of ``root``. Python tasks find this package where the calling process found it."""
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if here not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (here, known)))
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(of: int) -> Column:
    """A stable share of documents by id, for held-out checks."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data, and of words that reveal it, in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return find_personal_data(docs).select("doc_id", *map(of_kind, PATTERNS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(_fold(4) != 2)
    return train_toxicity(docs, labels).score(docs).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))


def similar_text_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by near-duplicate texts."""
    return join_similar_texts(read_table(spark, root, "documents"))


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that already stand earlier."""
    out = remove_repeated_bytes(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of what they decode to.

    The rank file is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks, keep_text=False)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encoded, ranks).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                                                F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that already stand earlier."""
    out = remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return mixing_shares(read_table(spark, root, "documents"), SOURCE_WEIGHTS)


def similar_embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the same label grouped by near-duplicates."""
    return link_similar_vectors(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = train_languages(docs.where(_fold(5) != 0))
    return model.predict(docs.select("doc_id", "text")).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "in_reach")


def conversation_prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with a digest of the conversations that end there."""
    tree = build_prefix_tree(turns, conversations)
    return tree.nodes.join(digest_ends(tree.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it passes the rules that labelled documents allow."""
    ensure_checkpoint_dir(spark)
    measured = measure_texts(read_table(spark, root, "documents")).checkpoint()
    judged = apply_cutoffs(measured, safe_cutoffs(measured, read_table(spark, root, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
