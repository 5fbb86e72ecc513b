"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, when, zeroifnull

from panelcast.llm.alignment import align_tokens, with_link_counts
from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.llm.chat import format_chats
from panelcast.llm.embedding_duplicates import find_embedding_duplicates
from panelcast.llm.language import LanguageIdentifier
from panelcast.llm.mixing import SourceMix, MixConfig, round_robin_weights
from panelcast.llm.near_duplicates import find_near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import QualityClassifier
from panelcast.llm.sharding import assign_shards
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.token_store import read_token_store, write_token_store
from panelcast.llm.tokenizing import Vocabulary
from panelcast.llm.top_k import to_integer_vectors, top_k
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import get_input_path


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 0.8, keeping one per cluster."""
    similarity = SimilarityConfig(shingle_words=2, threshold=0.8)
    return find_near_duplicates(_read_table(spark, data_dir, "documents"), similarity)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but a ``held_out`` quarter of them."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).label(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 1024-token context."""
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json")
    return count_tokens(
        _read_table(spark, data_dir, "documents"), vocabulary, limit=1024
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 3, 1, 2 to 150% of the corpus, and return per-document usage."""
    config = MixConfig(round_robin_weights(3, 1, 2), budget=1.5, max_epochs=2)
    return SourceMix.plan(_read_table(spark, data_dir, "documents"), config).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every fiftieth embedding."""
    vectors = to_integer_vectors(_read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles at minimum cost, and render it as ChatML."""
    return format_chats(_read_table(spark, data_dir, "conversations"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's position and checksum."""
    path = new_scratch_location(spark, "tokens").path
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json")
    write_token_store(
        _read_table(spark, data_dir, "documents"), path, vocabulary, end_id=1
    )
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's position and checksum."""
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json")
    pieces = pack_documents(
        _read_table(spark, data_dir, "documents"), vocabulary, length=1024, end_id=0
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    checksum = zeroifnull(crc32(col("text").cast("string"))).alias("text_crc32")
    assignments = assign_shards(
        _read_table(spark, data_dir, "documents"), shards=16, carry=[checksum]
    )
    return assignments.select(
        "doc_id",
        "size",
        "carried.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings with cosine similarity >= 0.98, keeping one per cluster."""
    return find_embedding_duplicates(
        _read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document, and count its links across the whole corpus."""
    byte_vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", plain_specials=True)
    piece_vocabulary = Vocabulary.load(spark, "piece_bpe_32k.model")
    aligned = align_tokens(
        _read_table(spark, data_dir, "documents"), byte_vocabulary, piece_vocabulary
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    link_counts = with_link_counts(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return link_counts.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of all but a ``held_out`` third."""
    docs, labels = (
        _read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = QualityClassifier.fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_input_path(data_dir, name))
