"""Each operator applied to the whole documents, pages, benchmark and labels tables of a folder."""

from __future__ import annotations

import os
import secrets
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm.compression_quality import score_quality, train_quality
from telemetron.llm.conversation_trie import conversation_trie
from telemetron.llm.decontamination import benchmark_passages, is_contaminated
from telemetron.llm.id_digests import digest_of_ids
from telemetron.llm.language import identify_language, train_language
from telemetron.llm.lexical_search import rank_documents
from telemetron.llm.line_dedup import drop_shared_lines
from telemetron.llm.packing import pack_documents
from telemetron.llm.pseudonyms import pseudonymise
from telemetron.llm.quality_rules import judge_quality
from telemetron.llm.simhash import near_duplicates
from telemetron.llm.token_counts import count_tokens
from telemetron.llm.vector_search import nearest_vectors
from telemetron.llm.warc import read_archives, write_archives
from telemetron.session import fresh_dir

KEPT_FROM_SCORE = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold number for each document, so that models are tested on documents they haven't seen."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Documents without their personal data.  Without a key, values are linked within this result only."""
    return pseudonymise(_table(spark, base_dir, "documents"), key or secrets.token_bytes(32))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list the record of every page."""
    archives = write_archives(_table(spark, base_dir, "pages"), fresh_dir(spark, "archives"))
    number = partial(F.regexp_extract, pattern=r"^urn:page:(-?\d+)$", idx=1)
    return read_archives(archives).select(
        number("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").try_cast("long").alias("refers_to"),
        "target_uri",
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into training sequences; a checksum stands for each piece's token ids."""
    pieces = pack_documents(_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
        "matches",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by compression; one fifth of the documents is held out of training."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = train_quality(docs, labels.filter(_fold("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEPT_FROM_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; one third of the documents is held out of training."""
    docs = _table(spark, base_dir, "documents")
    model = train_language(docs, docs.filter(_fold("doc_id", 3) != 1))
    return identify_language(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    kept = drop_shared_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = near_duplicates(_table(spark, base_dir, "documents"), words_per_shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rule_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules weighed by their learned accuracies; a few texts fail outright, whatever the rules say."""
    judged = judge_quality(_table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
        "quality",
    )


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(_table(spark, base_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five nearest neighbours of every ``every``-th embedding, components in steps of 1/256."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.when(finite, F.transform(x, lambda c: F.floor(256 * c.cast("double"))))
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % every == 0)


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations have in common from their first turn on; a checksum stands for those that end at a node."""
    nodes, ends = conversation_trie(turns, conversations)
    digests = digest_of_ids(ends, ["a", "b"], "conv_id")
    none = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(digests, ["a", "b"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ids_sha256", none).alias("ends_sha256"),
    )
