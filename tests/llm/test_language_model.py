"""The language model on small made-up texts: base figures, word order, and probabilities that add up to one."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from plantel.llm import jobs, pitman_yor

_random = random.Random(17)
FOLLOWERS = {word: _random.sample(range(60), 4) for word in range(60)}


def sentence(words: int) -> list[str]:
    """Every word is followed by one of four."""
    word, said = _random.randrange(60), []
    for _ in range(words):
        said.append(f"wort{word}")
        word = _random.choice(FOLLOWERS[word])
    return said


def test_word_order_counts_and_held_out_texts_beat_single_words(spark):
    said = [sentence(60) for _ in range(400)]
    shuffled = [_random.sample(words, len(words)) for words in said[300:]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(said + shuffled)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pitman_yor.score_texts(docs, docs.doc_id < 300).collect()}
    told, mixed = (sum(rows[i].score for i in ids) for ids in (range(300, 400), range(400, 500)))
    assert told > 0.7 * mixed and told > 0.7 * sum(rows[i].base_score for i in range(300, 400))
    assert all(rows[300 + i].base_score == pytest.approx(rows[400 + i].base_score) for i in range(100))


def test_word_order_counts_among_words_too_many_to_know_by_sight(spark):
    """Each of 6,000 words always has the same follower; their names tell nothing about it."""
    order = _random.sample(range(6000), 6000)
    said = [[f"w{order[(start + i) % 6000]}" for i in range(60)] for start in range(0, 6000, 15)] * 2
    held_out = [[f"w{order[(start + i) % 6000]}" for i in range(50)] for start in range(7, 6000, 100)]
    shuffled = [_random.sample(words, len(words)) for words in held_out]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(said + held_out + shuffled + held_out[:1])], "doc_id long, text string")
    rows = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, docs.doc_id < len(said)).collect()}
    begin, n = len(said), len(held_out)
    assert sum(rows[begin + i] for i in range(n)) > 0.7 * sum(rows[begin + n + i] for i in range(n))
    assert rows[begin + 2 * n] == pytest.approx(rows[begin])


def test_chances_of_the_next_dish_add_up_to_one(spark):
    pairs = spark.createDataFrame([(a * pitman_yor.DISHES + b, 1 + a * b % 7) for a, b in itertools.product(range(5), range(40))], "pair int, n long")
    chances = 10 ** pitman_yor.learn_pairs(pairs).astype(float)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4) and chances[3, 4] > chances[3, 100]


def test_one_letter_words_and_all_others_add_up_to_one(spark):
    """The speller's chances of the next byte add up to one after any three others."""
    words = spark.createDataFrame([("".join(_random.choices("abcde", k=4)), 2) for _ in range(300)], "word string, n long")
    spelling, _ = pitman_yor.learn_spelling(words)
    assert np.allclose((10 ** spelling.log_probs.astype(float)).reshape(-1, pitman_yor.SYMBOLS).sum(axis=1), 1, atol=1e-3)


def test_job_returns_the_folds_and_base_figures(spark, small_folder):
    docs = jobs.documents(spark, small_folder).collect()
    tokens = {d.doc_id: [*(w.decode() for w in (d.text or "").encode().lower().split()), None] for d in docs}
    held_out = {r.doc_id: r.held_out for r in jobs.documents(spark, small_folder).select("doc_id", (jobs.fold("doc_id", 7) == 2).alias("held_out")).collect()}
    counts = Counter(t for d in docs if not held_out[d.doc_id] for t in tokens[d.doc_id])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    got = jobs.language_model_scores(spark, small_folder)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(docs)
    for doc, row in rows.items():
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[doc], len(tokens[doc]), sum(counts.values()))
        assert row.n_known == sum(counts[t] > 0 for t in tokens[doc]) and row.score < 0
        assert row.base_score == pytest.approx(sum(math.log10(counts[t] + 1) - total for t in tokens[doc]))


def test_word_pairs_of_texts_are_not_stored(spark, monkeypatch):
    """Tables kept between steps hold counts of words, not a row for every word of every text."""
    stored = []
    cut = pitman_yor.cut_lineage
    monkeypatch.setattr(pitman_yor, "FREQUENT_WORDS", 10)
    monkeypatch.setattr(pitman_yor, "cut_lineage", lambda df, *names: stored.append(cut(df, *names)) or stored[-1])
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in range(100))) for i in range(200)], "doc_id long, text string")
    rows = pitman_yor.score_texts(docs, docs.doc_id < 100).collect()
    assert len(rows) == 200 and len({round(r.score, 6) for r in rows}) == 1
    assert max(df.count() for df in stored) < 5_000
