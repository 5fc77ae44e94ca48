"""One job per corpus operator, ``(spark, table_root) -> DataFrame``, over the whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.llm import (alignment, exact, licenses, mixing, packing, passages, pieces, quality, simhash, sketches,
                        token_files)
from chorus.llm.common import read
from chorus.session import new_run_dir


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes of each document when sources weigh 3, 1, 2 and share 150% of all words."""
    return mixing.mix_sizes(read(spark, root, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def deduplicate_exact(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, matched through a fresh digest index."""
    index = exact.open_index(spark, f"{new_run_dir(spark, 'digest-index')}/index")
    found = exact.deduplicate(read(spark, root, "documents"), index)
    exact.close_index(spark, index)
    return found


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(read(spark, root, "documents"), length=3)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Containment fingerprints of all documents and of edited copies, and how alike they are."""
    return sketches.compare_with_following(read(spark, root, "documents"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality.score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as one token file in ``doc_id`` order and read back."""
    path = f"{new_run_dir(spark, 'token-file')}/tokens"
    token_files.write_tokens(read(spark, root, "documents"), path)
    return token_files.read_documents(spark, path)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes or more that occur earlier."""
    return passages.removal_digests(read(spark, root, "documents"))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again."""
    return pieces.round_trip_digests(read(spark, root, "documents"))


def align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common the pairs are."""
    return alignment.align_documents(read(spark, root, "documents"))
