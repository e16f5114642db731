"""The corpus pipeline from end to end, on small made-up documents."""

import random

import pytest

import corpus_pipeline

BAGS = {"en": "the of and with from that this have which their river stone".split(), "de": "der die und nicht mit sich auch werden einer über Fluss Stein".split()}


def made_up(labelled):
    """(doc_id, text, lang, source): clean documents, copies, odd rows, and null languages."""
    draw = random.Random(8)
    rows = []
    for i in range(60):
        lang = ["en", "de"][i % 2]
        words = [draw.choice(BAGS[lang]) + (f" item{draw.randrange(10**6)}" if n % 4 == 0 else "") for n in range(90)]
        rows.append((i, " ".join(words), lang if labelled and i % 5 else None, f"host{i % 3}"))
    rows += [(100, rows[0][1], None, None), (101, rows[1][1] + " end", None, "host1"), (2, rows[2][1], rows[2][2], "host2")]
    return rows + [(200, None, "en", "host0"), (201, "", None, None), (202, "spam " * 300, "en", "host0")]


def packed_ids(spark, rows, tmp_path, schema="doc_id long, text string, lang string, source string"):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}


@pytest.mark.parametrize("labelled", [True, False])
def test_clean_documents_stay_and_copies_go(spark, tmp_path, labelled):
    assert packed_ids(spark, made_up(labelled), tmp_path) == set(range(60))


def test_clashing_names_and_null_columns(spark, tmp_path):
    rows = [(doc, text, lang, None, 0, "x", 1) for doc, text, lang, _ in made_up(True)]
    schema = "doc_id long, text string, lang string, source string, _told int, lang_pred string, score int"
    assert packed_ids(spark, rows, tmp_path, schema) == set(range(60))


def test_empty_table(spark, tmp_path):
    assert packed_ids(spark, [], tmp_path) == set()


def test_each_language_is_predicted_once(spark):
    docs = spark.createDataFrame(made_up(True), "doc_id long, text string, lang string, source string")
    known = corpus_pipeline.keep_known_language(spark, docs, "")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
