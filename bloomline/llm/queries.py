"""The corpus operations applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .best_fit import pack_best_fit, token_pieces
from .cotraining import quality_scores
from .fertility import fertility_rules
from .language_model import score_texts
from .leaks import benchmark_leaks
from .mixing import mix_copies
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .repeats import remove_repeats
from .sharding import assign_shards


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many words repeat an earlier document, and a digest of what is kept."""
    out = remove_repeats(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate group on five-word shingles at a Jaccard similarity of 0.8."""
    return near_duplicates(read_table(spark, root, "documents"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under a model of the documents outside one fold."""
    return score_texts(read_table(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    return assign_shards(read_table(spark, root, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes at weights 3, 1, 2."""
    return mix_copies(read_table(spark, root, "documents"))


def tokeniser_fertility(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repetition and tokeniser measures of every document, and whether it is kept."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    out = fertility_rules(read_table(spark, root, "documents"))
    return out.select(*first, *[c for c in out.columns if c not in first])


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the number of word edits."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in training sequences of 2048."""
    return pack_documents(read_table(spark, root, "documents"))


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is clean and of good quality, learned from the labelled ones."""
    good = F.expr("quality = 1 AND toxic = 0").alias("good")
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels").select("doc_id", good))


def best_fit_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's pieces of up to 1024 token ids lie in as few sequences as best fit needs."""
    pieces = token_pieces(read_table(spark, root, "documents"))
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
