"""Ready-to-run text jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents`` (and
``embeddings``) and returns its result as a DataFrame, one row per document
unless it says otherwise.  Tokenizer files come from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.llm import bpe_tree, embedding_links, host_quality, language_id, licenses, middle_filling, near_duplicates, packing, pitman_yor, pseudonyms, repeated_passages, token_counts, whitening
from plantel.llm.vocabularies import vocabulary_file

TOKEN_LIMIT = 4096
# Documents are near duplicates from this overlap of their five-word shingles.
DUPLICATE_PERCENT = 85
LEAST_COSINE = 0.98
# Seed of the cuts when middles are moved.
MIDDLE_SEED = "1"
COMPONENTS = 16
# Words in a passage that counts as repeated.
PASSAGE_WORDS = 50
# Ids that the packed data uses: the marker inside texts, and the end of every document.
END_OF_TEXT_ID = 50256
SEPARATOR_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it is kept, judged with its host."""
    return host_quality.judge_documents(documents(spark, folder))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every text and their decoding, as digests."""
    return bpe_tree.encoding_digests(documents(spark, folder), vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every text; one fold in five is held out of training."""
    docs = documents(spark, folder)
    model = language_id.learn_languages(docs.filter(fold("doc_id", 5) != 0))
    return language_id.identify_languages(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text, and whether it exceeds the limit of a context."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary_file("piece_bpe_32k.model"), TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All texts packed into training sequences, one row per piece of a document."""
    return packing.pack_documents(documents(spark, folder), vocabulary_file("byte_bpe_50k.tiktoken"), END_OF_TEXT_ID, SEPARATOR_ID)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every text."""
    return licenses.find_licenses(documents(spark, folder))


def pseudonym_key() -> bytes:
    """The key in ``PSEUDONYM_KEY``, which links values across runs, or one for this run alone."""
    return os.environ.get("PSEUDONYM_KEY", "").encode()[:64] or secrets.token_bytes(32)


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal data replaced, and how many values were replaced in each."""
    return pseudonyms.pseudonymise(documents(spark, folder).select("doc_id", "text"), pseudonym_key(), count="n_replaced")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every text, and the one of each group to keep."""
    return near_duplicates.near_duplicates(documents(spark, folder), DUPLICATE_PERCENT)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near duplicates of every embedding among those with its label, one row per vector."""
    return embedding_links.link_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), LEAST_COSINE)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text; one fold in seven is held out of training."""
    scored = pitman_yor.score_texts(documents(spark, folder), fold("doc_id", 7) != 2)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_filling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with their middles moved to the end, and the texts rebuilt from that, as digests."""
    moved = middle_filling.restore_texts(middle_filling.move_middles(documents(spark, folder), MIDDLE_SEED))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the main components of their whitened space, one row per vector and component."""
    return whitening.whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), COMPONENTS)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All texts without the passages that an earlier document holds, as digests."""
    left = repeated_passages.remove_repeated_passages(documents(spark, folder), PASSAGE_WORDS)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
