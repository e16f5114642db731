"""Removal of repeated passages, against a plain comparison of all windows."""

import random

import pytest

from plantel.llm.repeated_passages import remove_repeated_passages

WORDS = "la the río stone 漢字 a b c".split()


def without_repeats(rows, width):
    """Sorted (doc_id, words, removed words, kept text), one window at a time."""
    texts = [(doc, [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]) for doc, text in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - width + 1) if doc is not None else ():
            window = tuple(words[i : i + width])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - width + 1) if doc is not None else ():
            if first[tuple(words[i : i + width])] < doc:
                gone |= set(range(i, i + width))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def made_up_texts(rng):
    """Documents that share passages, some of them edited, and odd rows."""
    passages = [rng.choices(WORDS + [f"w{i}" for i in range(200)], k=rng.randrange(3, 60)) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a " * 70), (4, "a\n" * 90), (None, "a " * 80), (5, "one two " * 30)]
    for doc in range(10, 120):
        words = []
        for _ in range(rng.randrange(5)):
            passage = list(rng.choice(passages))
            if passage and rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = f"edit{doc}"
            words += passage + rng.choices(WORDS, k=rng.randrange(4))
        rows.append((doc, rng.choice(" \n").join(words) + rng.choice(["", " "])))
    rows += [(50, rows[20][1]), (50, rows[20][1]), (51, rows[40][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width", [1, 2, 7, 12])
def test_equals_a_comparison_of_all_windows(spark, width):
    rows = made_up_texts(random.Random(width))
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, start int, digest string").repartition(4)
    got = [tuple(r) for r in remove_repeated_passages(docs, width).collect()]
    assert sorted(got, key=repr) == without_repeats(rows, width)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 50).collect() == []


def test_a_very_long_text_and_its_copy(spark):
    rng = random.Random(1)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400_000))
    docs = spark.createDataFrame([(1, text), (2, "start " + text + " end")], "doc_id long, text string")
    assert [tuple(r) for r in remove_repeated_passages(docs, 50).orderBy("doc_id").collect()] == [(1, 400_000, 0, text), (2, 400_002, 400_000, "start end")]
