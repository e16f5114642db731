"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written to
Parquet and read again, and all but the last return the columns of
``documents``.  Documents need an id; a null in any other column is fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.llm import host_quality, jobs, language_id, near_duplicates, packing, pseudonyms
from plantel.llm.vocabularies import vocabulary_file
from plantel.session import cut_lineage

LEAST_WORDS = 5
LEAST_LANGUAGE_SCORE = 0.5
DUPLICATE_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive, rule-breaking and nearly empty documents, judged with their hosts.

    Short documents stay: packing puts them together with others.
    """
    kept = host_quality.judge_documents(docs, min_words=LEAST_WORDS).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in the language where it is missing.

    Languages are learned from the documents that name theirs.  If none does,
    nothing can be told about any document, and all stay.
    """
    model = language_id.learn_languages(docs)
    if not model.labels:
        return docs
    told = "_" * (1 + max(map(len, docs.columns)))  # longer than any name of the input
    known = docs.withColumn(told, language_id.language_of(model, spark)).filter(
        (F.col(told)["lang_pred"] != language_id.UNDETERMINED) & (F.col(told)["score"] >= LEAST_LANGUAGE_SCORE)
    )
    return known.withColumn("lang", F.coalesce("lang", F.col(told)["lang_pred"])).select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs, DUPLICATE_PERCENT).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), jobs.END_OF_TEXT_ID, jobs.SEPARATOR_ID)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
