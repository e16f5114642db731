"""The text operators on small made-up rows, against plain Python and the tokenizer libraries."""

import math
import random
import re
import time
from collections import Counter

import pytest

import corpus_pipeline
from plantel.llm import bpe_tree, embedding_links, host_quality, language_id, licenses, near_duplicates, packing, pitman_yor, pseudonyms, token_counts
from plantel.llm.components import connected_components
from plantel.llm.vocabularies import byte_bpe, piece_model, vocabulary_file

RANKS = vocabulary_file("byte_bpe_50k.tiktoken")
PIECES = vocabulary_file("piece_bpe_32k.model")

WORDS = "the of and river stone walks quietly under bright morning light while old boats drift toward harbour".split()
_random = random.Random(5)


def prose(n: int) -> str:
    return " ".join(_random.choice(WORDS) + str(_random.randrange(40)) for _ in range(n))


LONG = prose(30_000)
ORIGINAL = prose(120)

# Made up: null, empty and very long texts, repeated rows, near copies, and columns named like the operators' own.
ROWS = [
    (1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t", "en", None), (4, "x", "fr", "a"), (5, LONG, "en", "a"), (6, LONG, "en", "b"),
    (7, ORIGINAL, "en", "b"), (8, ORIGINAL + " end", "en", "b"), (9, ORIGINAL, "en", "b"), (9, ORIGINAL, "en", "b"), (10, prose(80), None, "a"),
    (11, "12 345 !!", "fr", "c"), (12, "été où ça déjà " * 30, "fr", "c"), (13, "MIT License\nand the GNU General Public License, version 3.", "en", "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string, row int, word string, host int, label int, bucket int, place int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 0, "w", 0, 0, 0, 0) for row in ROWS], SCHEMA).repartition(3, "doc_id").cache()


OPERATORS = {
    "quality": lambda docs: host_quality.judge_documents(docs),
    "bpe": lambda docs: bpe_tree.encoding_digests(docs, RANKS),
    "language": lambda docs: language_id.identify_languages(docs, language_id.learn_languages(docs)),
    "duplicates": lambda docs: near_duplicates.near_duplicates(docs, 85),
    "licenses": lambda docs: licenses.find_licenses(docs),
    "pseudonyms": lambda docs: pseudonyms.pseudonymise(docs, b"key"),
    "scores": lambda docs: pitman_yor.score_texts(docs, docs.doc_id > 0),
    "counts": lambda docs: token_counts.count_tokens(docs, PIECES, 4096),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(docs, name):
    assert sorted(r.doc_id for r in OPERATORS[name](docs).collect()) == sorted(row[0] for row in ROWS)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_quality_measures(docs):
    got = {r.doc_id: r for r in host_quality.judge_documents(docs).collect()}
    for doc, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + step for i, window in enumerate(windows) if counts[window] > 1 for step in range(3)}
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_tree_encoding_equals_the_library():
    library = byte_bpe(RANKS)
    for leaf in (1, 3, 8):
        codec = bpe_tree.TreeCodec(RANKS, leaf)
        for _ in range(500):
            text = "".join(_random.choice("ab 's're \n\t  é漢字 　'll12!?-") for _ in range(_random.randrange(60)))
            assert codec.encode(text) == library.encode_ordinary(text)
            assert codec.decode(codec.encode(text)) == text.encode()


def test_token_counts_equal_the_library(docs):
    model = piece_model(PIECES)
    expected = {doc: len(model.encode(text or "")) for doc, text, *_ in ROWS}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECES, 4096).collect()} == expected


def test_packing_places_every_token_once(docs):
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), RANKS, 50256, 1).collect()
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        ends = Counter()
        for piece in sorted(pieces, key=lambda p: (p[key], p[at])):
            assert piece[at] == ends[piece[key]]
            ends[piece[key]] += piece.length
        assert key == "doc_id" or max(ends.values()) <= packing.CAPACITY
    library = byte_bpe(RANKS)
    assert {p.doc_id: p.doc_tokens for p in pieces} == {doc: len(library.encode_ordinary(text or "")) + 1 for doc, text, *_ in ROWS}


def test_near_copies_form_one_component(docs):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert got == {doc: {6: 5, 8: 7, 9: 7}.get(doc, doc) for doc, *_ in ROWS}


def test_license_places_and_labels(docs):
    found = next(r for r in licenses.find_licenses(docs).collect() if r.doc_id == 13)
    assert (found.n_words, found.n_base, found.first_word, found.last_word, found.base_labels, found.labels) == (10, 2, 0, 5, "gpl,mit", "gpl,gpl-3.0,mit")


def test_pseudonyms_keep_format_and_links():
    # Made-up personal data.
    text = "Mail ann.b7@mail.example.com, card 4539 1488 0343 6467, born 28.02.1987; again 4539-1488-0343-6467."
    changed, n = pseudonyms.pseudonymise_text(text, b"key")
    assert n == 4 and re.sub(r"\w", "x", changed) == re.sub(r"\w", "x", text)
    cards = [re.sub(r"\D", "", c) for c in re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", changed)]
    assert cards[0] == cards[1] != "4539148803436467" and pseudonyms.luhn_sum(cards[0]) % 10 == 0
    assert sorted(pseudonyms.permute(i, 1000, b"key", "t") for i in range(1000)) == list(range(1000))
    assert pseudonyms.pseudonymise_text("Version 2.0 costs 15 = cheap", b"key")[1] == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    bags = {"en": "the of and with from that this have which their".split(), "de": "der die und nicht mit sich auch werden einer über".split()}
    rows = [(i, " ".join(_random.choices(bags[lang], k=8)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(table.filter("doc_id < 80"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(table.filter("doc_id >= 80"), model).collect()}
    assert got == {i: lang for i, _, lang in rows if i >= 80}


def test_language_model_base_and_proper_probabilities(docs):
    rows = {r.doc_id: r for r in pitman_yor.score_texts(docs, docs.doc_id != 10).collect()}
    tokens = {i: [*(text or "").lower().split(), None] for i, (_, text, *_) in enumerate(ROWS)}
    counts = Counter(t for i, row in enumerate(ROWS) if row[0] != 10 for t in tokens[i])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    for i, (doc, *_) in enumerate(ROWS):
        assert rows[doc].base_score == pytest.approx(sum(math.log10(counts[t] + 1) - total for t in tokens[i]))
        assert rows[doc].n_known == sum(counts[t] > 0 for t in tokens[i]) and rows[doc].score < 0


def test_embedding_links_equal_all_pairs(spark):
    centres = [[_random.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    vectors = [(i, [x * 2 + _random.gauss(0, 0.1) for x in centres[i % 12]], i % 2) for i in range(150)]
    vectors += [(200, None, 1), (201, [0.0] * 6, 1), (202, [float("nan")] * 6, 1), (203, [None, 1.0], 1), (204, [1.0] * 6, None), (205, [1.0, 2.0], 1), (206, [2.0, 4.0], 1), (207, [1.0, 2.0], 1)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    good = [v for v in vectors if v[0] < 200 or v[0] > 204]
    linked = Counter(a[0] for a in good for b in good if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.98)
    got = embedding_links.link_embeddings(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int"), 0.98).collect()
    assert {r.vec_id: r.n_links for r in got} == {v[0]: linked[v[0]] for v in vectors}


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 21)}, 51: 50}


def test_texts_outside_a_crowd_meet_each_other(spark):
    """A bucket of one large group and two others that anchors may never have paired."""
    entries = spark.createDataFrame([(i, 7, 52) for i in range(52)], "doc_id long, bucket long, members long")
    stars = spark.createDataFrame([(i, 0) for i in range(1, 50)], "id long, component long")
    left = near_duplicates.left_by_large_groups(near_duplicates.in_groups(entries, stars))
    assert [tuple(r) for r in near_duplicates.candidate_pairs(left).collect()] == [(51, 50)]


def test_copies_of_copies_join_the_group(spark):
    rng = random.Random(5)

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**8)}"
        return words

    base = [f"word{rng.randrange(10**7)}" for _ in range(300)]
    texts = [base] + [edited(base, 3) for _ in range(300)]
    texts += [edited(texts[7 * k], 4) for k in range(30)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {row.component_id for row in near_duplicates.near_duplicates(docs, 85).collect()} == {0}


def test_copies_of_lightly_edited_copies_join_a_large_group(spark):
    """Each copy of a copy reaches the group through its own model only, which has one word of its own."""
    rng = random.Random(11)
    base = [f"word{rng.randrange(10**7)}" for _ in range(300)]

    def edited(words, places):
        return [f"edit{rng.randrange(10**8)}" if i in places else word for i, word in enumerate(words)]

    texts = [base] + [edited(base, {5 + i % 290}) for i in range(2000)]
    for k in range(100):
        own = 5 + 7 * k % 290
        texts.append(edited(texts[1 + 7 * k], {(own + step) % 280 + 8 for step in (50, 100, 150, 200)}))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {row.component_id for row in near_duplicates.near_duplicates(docs, 85).collect()} == {0}


@pytest.mark.parametrize(
    "value, after",
    [("4539 1488 0343 6467", " 12/26"), ("4539 1488 0343 6467", " 124"), ("ES91 2100 0418 4502 0005 1332", " EUR"), ("555-123-4567", " 1234")],
)
def test_values_are_found_before_other_words_and_numbers(value, after):
    # Made-up personal data.
    changed, n = pseudonyms.pseudonymise_text(f"Paid with {value}{after}.", b"key")
    assert n == 1 and value not in changed and changed.endswith(after + ".")
    assert pseudonyms.pseudonymise_text(f"Paid with {value}.", b"key")[0] == changed.removesuffix(after + ".") + "."


def test_a_card_after_a_number_is_found():
    # Made-up personal data.
    changed, n = pseudonyms.pseudonymise_text("Order 12 4539 1488 0343 6467", b"key")
    assert n == 1 and changed.startswith("Order 12 ") and "6467" not in changed


def test_a_card_whose_code_completes_a_longer_valid_number_is_replaced_with_it():
    # Made-up personal data.
    changed, n = pseudonyms.pseudonymise_text("Paid with 4539 1488 0343 6467 123.", b"key")
    assert n == 1 and "4539 1488 0343 6467" not in changed


def test_short_licence_notices(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "Licensed under Apache 2.0": "apache-2.0", "GPLv3": "gpl-3.0",
        "Licensed under the Apache License v2.0": "apache,apache-2.0", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0", "License: GPL-2.0-or-later": "gpl-2.0", "Released under the GPL": "gpl",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1", "AGPLv3": "agpl-3.0", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "License: BSD": "bsd",
        "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: EPL-2.0": "epl-2.0", "SPDX-License-Identifier: Zlib": "zlib",
        "SPDX-License-Identifier: BSL-1.0": "boost-1.0", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa", "SPDX-License-Identifier: CC0-1.0": "cc0-1.0", "SPDX-License-Identifier: Unlicense": "unlicense",
        "SPDX-License-Identifier: Artistic-2.0": "artistic-2.0", "SPDX-License-Identifier: PostgreSQL": "postgresql", "SPDX-License-Identifier: OFL-1.1": "ofl-1.1", "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: CDDL-1.0": "cddl", "SPDX-License-Identifier: MS-PL": "ms-pl", "SPDX-License-Identifier: EUPL-1.2": "eupl", "Studied at MIT, wrote Ruby": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {list(notices)[r.doc_id]: r.labels for r in licenses.find_licenses(docs).collect()} == notices


def test_licence_sentences_with_long_clauses(spark):
    clause = "example " * 50
    texts = [f"Neither the name of {clause}nor the names of its contributors", f"Unauthorized copying of {clause}is prohibited"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(docs).collect()} == {0: "bsd-3-clause", 1: "proprietary"}


def test_pipeline_keeps_one_row_of_a_repeated_document(spark):
    docs = spark.createDataFrame([(1, ORIGINAL), (1, ORIGINAL), (2, ORIGINAL), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3]


def test_equal_vectors_with_long_labels_link_within_their_label_only(spark):
    rows = [(i, [1.0, 2.0], "x" * 64 + end) for i, end in enumerate("aab")]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"), 0.98).collect()
    assert {r.vec_id: r.n_links for r in got} == {0: 1, 1: 1, 2: 0}


def test_percent_encoded_text_takes_linear_time():
    text = "%D0%B0" * 170_000 + " ann@mail.example.com"
    began = time.perf_counter()
    changed, n = pseudonyms.pseudonymise_text(text, b"key")
    assert n == 1 and "ann@" not in changed and time.perf_counter() - began < 10


@pytest.mark.parametrize("date", ["12/25/2020", "1/2/1990", "12/5/1990", "1/12/1990", "31.1.2001", "2001-01-31", "05/06/2007"])
def test_dates_keep_the_width_of_their_fields(date):
    for key in (b"a", b"b", b"c"):
        changed, n = pseudonyms.pseudonymise_text(f"Born {date}.", key)
        assert n == 1 and re.sub(r"\d", "9", changed) == re.sub(r"\d", "9", f"Born {date}.")
    assert changed != f"Born {date}."


def test_long_words_are_counted_but_not_kept(spark):
    texts = ["漢字" * 40 + str(i) for i in range(300)] * 2 + ["short words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = piece_model(PIECES)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECES, 4096).collect()} == {i: len(model.encode(t)) for i, t in enumerate(texts)}
    assert all(len(word) <= token_counts.LONGEST_KEPT for word in token_counts.frequent_lengths(docs, PIECES))
