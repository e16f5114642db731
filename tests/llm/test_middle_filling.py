"""Fill-in-the-middle transformation, against the same rules applied text by text."""

import hashlib
import random
import re

from plantel.llm.middle_filling import Rates, move_middles, restore_texts

TEXTS = [None, "", "a", "one two, three.", "holds <M> already", "<", "<S", "é漢字 𝄞 z\n\n\x00\t'quoted' ", "x" * 300_000, "word " * 200_000]


def moved_text(doc_id, text, rates):
    """(units, form, prefix characters, middle characters, output)."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 100 - rates.plain:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < rates.suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_rules_text_by_text_and_restores_every_text(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab <>PSM,é漢\n", k=rng.randrange(40))) for _ in range(500)]
    rows = [(None if i == 20 else i, text, "n", i) for i, text in enumerate(texts)] + [(3, texts[3], "n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, h1 int").repartition(3)
    for rates in (Rates(), Rates(plain=0, suffix_first=50)):
        got = restore_texts(move_middles(docs, "1", rates)).collect()
        expected = [(doc, *moved_text(doc, text or "", rates), text or "") for doc, text, *_ in rows]
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_empty_table(spark):
    assert restore_texts(move_middles(spark.createDataFrame([], "doc_id long, text string"), "1")).collect() == []
