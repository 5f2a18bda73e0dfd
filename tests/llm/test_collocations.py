"""Phrase mining against a count of every phrase in plain Python; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa

from tallyweave.llm import collocations as module
from tallyweave.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows, least, top, within):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [w.decode() for w in re.split(rb"[\x20\x09]+", piece) if w]
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = any(
                len(q) > len(p) and 100 * b >= within * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in frequent.items()
            )
            if not inside:
                score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


def corpus():
    draw = random.Random(5)
    words = ["Alpha", "beta", "été", "ÉTÉ", "γ", "東京", "de", "la", "x-y", " "]
    rows = []
    for i in range(300):
        marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
        text = "".join(draw.choice(words[: 4 + i % 7]) + draw.choice(marks) for _ in range(draw.randrange(60)))
        rows.append((text, draw.choice(["en", "fr", None, ""])))
    rows += [(None, "en"), ("", None), (" \t\n", "en"), ("...", "de"), ("de la mer et de la terre " * 3000, "fr")] + [("a b c d e", "en")] * 40
    return rows


def test_phrases_match_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, lang, "p", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    for least, top, within in ((5, 2000, 80), (12, 7, 50)):
        got = sorted(tuple(r) for r in collocations(docs, least, top, within).collect())
        assert got == brute_force(rows, least, top, within)


def test_blocks_end_between_pieces(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 50)
    texts = [t for t, _ in corpus() if t]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    blocks = [data for _, data in module._blocks(iter([batch]))]
    assert b"".join(blocks) == "\n".join(texts).encode().lower() and len(blocks) > 50
    assert all(module.PIECE_END.match(data[-1:]) for data in blocks[:-1])


def test_small_parts_of_a_table_are_counted_together(spark):
    tasks = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([(i, "to and fro", "en", "", 0) for i in range(40 * tasks)], SCHEMA).repartition(5 * tasks)
    sent = module._counts_by_task(docs, 30, "text", "lang").groupBy("phrase").agg({"*": "count", "n": "sum"}).collect()
    assert len(sent) == 7 and all(times <= tasks for _, times, _ in sent)
    assert {phrase: n for phrase, _, n in sent}["to and fro"] == 40 * tasks


def test_counts_sent_early_add_up(monkeypatch):
    texts = [t for t, _ in corpus() if t] * 2
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    often = SimpleNamespace(value=b"\xff" * 2 ** (module.TABLE_BITS - 3))

    def counted():
        sums, rows = Counter(), 0
        for part in module._count_phrases(often)(iter([batch, batch])):
            rows += part.num_rows
            for row in part.to_pylist():
                sums[row["phrase"]] += row["n"]
        return sums, rows

    whole, fewest = counted()
    monkeypatch.setattr(module, "HELD_BYTES", 1000)
    early, rows = counted()
    assert early == whole and len(whole) == fewest < rows


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, "", 0), (2, "one", "en", "", 0)], SCHEMA)).collect() == []
