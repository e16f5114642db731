"""Connected components against a plain union of sets, and without rounds that change nothing."""

import random

from plantel.llm import components


def test_components_of_random_links_and_long_chains(spark):
    links = [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(200)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7)]
    least = {node: node for link in links for node in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(links * 2, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((node, first) for node, first in least.items() if node != first)


def test_stars_are_stored_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "cut_lineage", lambda df, *_: stored.append(df) or df)
    found = components.connected_components(spark.createDataFrame([(5, 1), (1, 6), (9, 8)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(5, 1), (6, 1), (9, 8)] and len(stored) == 1
