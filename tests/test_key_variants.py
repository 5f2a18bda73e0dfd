"""Keys that differ only in case or Unicode form, against plain Python; the messages are made up for the test."""

from collections import defaultdict
from unicodedata import normalize

import pytest

from tallyweave.plans.messages import batch_sum_by_key, key_variant_totals
from tests.builders import messages


def expected(totals):
    groups = defaultdict(list)
    for key, total in totals.items():
        groups[normalize("NFD", normalize("NFD", key).casefold())].append((-total, key))
    result = [(min(g)[1], len(g), -min(g)[0], -sum(t for t, _ in g)) for g in groups.values() if len(g) > 1]
    return sorted(result)


def test_full_folding_and_ties(spark, scratch):
    keys = ["Straße", "STRASSE", "strasse", "É", "é", "é", "the", "The", "the ", "ŉ", "ʼn", "ﬁn", "FIN", "İ", "i̇", "Σ", "ς", "σ", "alone"]
    rows = [("word_tally", 0, i, 0, key, str(1 + i % 2)) for i, key in enumerate(keys)]
    messages(spark, rows).write.parquet(f"{scratch}/topic_messages.parquet")
    got = sorted(tuple(r) for r in key_variant_totals(spark, scratch).collect())
    assert got == expected({key: 1 + i % 2 for i, key in enumerate(keys)})
    assert ("STRASSE", 3, 2, 4) in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, data_root, folder):
    totals = {r["key"]: r["total"] for r in batch_sum_by_key(spark, f"{data_root}/{folder}").collect()}
    got = sorted(tuple(r) for r in key_variant_totals(spark, f"{data_root}/{folder}").collect())
    assert got == expected(totals) and got
