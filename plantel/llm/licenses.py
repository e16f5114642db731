"""Find licence notices with ordered signature rules.

Texts are read as words of letters, digits and non-ASCII characters with A-Z
in lower case.  Only texts that pass a keyword prefilter are searched.  In
those, every word that opens a rule is a place to look: the rules with that
keyword are tried on the words that follow.  Of overlapping detections, one
that lies inside another is suppressed, and of two on the same words the rule
with the higher priority stays.  Base phrases count wherever they stand.

Only DataFrame functions are used.  A null text is empty: no words, no
labels, score 0.  Repeated rows each get their own result.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.llm.license_rules import BASE_PHRASES, PREFILTER, license_rules, most_words
from plantel.session import cut_lineage

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: how many base
    phrases stand in the text, and the first and last word where one starts;
    ``base_labels`` and ``labels``: sorted and comma-joined; ``score``: 0
    without a label, nearer 1 the longer the best evidence.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    scanned = cut_lineage(
        docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.size(words_of(body)).cast("long").alias("n_words"),
            F.when(reduce(or_, (F.lower(body).contains(word) for word in PREFILTER)), body).alias("notice"),
        ),
        spark,
        "license-notices",
    )
    rules = [(r.priority, r.label, r.keyword, f"^({r.pattern})(?: |$)", False) for r in license_rules()]
    rules += [(-1, label, phrase.partition(" ")[0], f"^({phrase})(?: |$)", True) for phrase, label in BASE_PHRASES.items()]
    names = ("priority", "label", "keyword", "pattern", "base")
    listed = F.from_json(F.lit(json.dumps([dict(zip(names, rule)) for rule in rules])), "array<struct<priority int, label string, keyword string, pattern string, base boolean>>")
    keywords = F.array(*(F.lit(k) for k in sorted({rule[2] for rule in rules})))
    lowered = F.translate("notice", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    places = (
        scanned.filter(F.col("notice").isNotNull())
        .select("row", words_of(lowered).alias("words"))
        .select("row", "words", F.posexplode("words").alias("start", "keyword"))
        .filter(F.array_contains(keywords, F.col("keyword")))
        .select("row", "start", "keyword", F.array_join(F.slice("words", F.col("start") + 1, most_words(license_rules())), " ").alias("ahead"))
    )
    found = (
        places.join(F.broadcast(spark.range(1).select(F.inline(listed))), "keyword")
        .withColumn("matched", F.expr("regexp_extract(ahead, pattern, 1)"))
        .filter(F.col("matched") != "")
        .withColumn("length", F.size(F.split("matched", " ")))
        .withColumn("stop", F.col("start") + F.col("length"))
        .select("row", "start", "stop", "length", "label", "base", "priority")
    )
    before = Window.partitionBy("row", "base").orderBy("start", F.desc("stop"), "priority").rowsBetween(Window.unboundedPreceding, -1)
    standing = found.withColumn("covered", F.coalesce(F.max("stop").over(before) >= F.col("stop"), F.lit(False)) & ~F.col("base")).filter(~F.col("covered"))
    base = F.col("base")
    sorted_labels = lambda labels: F.array_join(F.array_sort(labels), ",")
    notices = standing.groupBy("row").agg(
        F.sum(base.cast("long")).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        sorted_labels(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        sorted_labels(F.collect_set("label")).alias("labels"),
        (F.max("length") / (F.max("length") + 1.0)).alias("score"),
    )
    return scanned.select("doc_id", "row", "n_words").join(notices, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
