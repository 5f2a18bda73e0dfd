"""The corpus operators against brute force and round trips, on rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyweave.llm.bpe import SPLIT_PATTERN, ByteBpe, PerfectHash
from tallyweave.llm.components import connected_components
from tallyweave.llm.decontamination import contamination, drop_contaminated, find_passages
from tallyweave.llm.exact_dedup import drop_copies, find_copies
from tallyweave.llm.language_model import fit_word_model
from tallyweave.llm.licenses import BSD_CLAUSES, TEXTS, find_licences
from tallyweave.llm.near_dedup import drop_near_duplicates, near_duplicates
from tallyweave.llm.sharding import shard_documents
from tallyweave.llm.text import stored_for_now
from tallyweave.llm.token_counts import WORD_START, TokenCounter, UnigramVocabulary
from tallyweave.llm.toxicity import drop_toxic, fit_toxicity
from tallyweave.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, locator string, digest string, words string, document string"
WORDS = "lantern river copper meadow signal orbit velvet thunder island harbor Éclair über ñandu 東京 stone".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


LONG = prose(1, 300)
# Copies, near copies, nulls, blanks, repeated rows and ids, and columns named like the operators' own.
ROWS = [
    (1, LONG), (2, LONG.upper().replace("É", "É")), (3, LONG), (3, LONG), (4, LONG.replace("7", "8", 3)), (5, None), (6, ""),
    (7, " \n\t"), (8, "one"), (9, "one two"), (None, "one two"), (10, prose(2, 200)), (11, prose(2, 195) + " tail"),
    (12, "x" * 70_000), (13, prose(3, 5000)), (14, "!!! ... ,,,"), (15, "\x00 odd ​ bytes \U0001f600" * 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_keep_the_largest_id(docs, weak):
    # A digest of the length alone lets different texts collide; their bytes keep them apart.
    digest = {"digest": lambda t: F.length(t).cast("string")} if weak else {}
    got = find_copies(docs, **digest).collect()
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[lower(t)].append(i)
    want = Counter((i, max(g, key=lambda x: -1 if x is None else x), len(g)) for g in groups.values() for i in g)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


def test_rows_that_share_a_file_row_are_kept_apart(spark, scratch):
    """Passages split from stored documents, joined and united frames: nothing unique is lost."""
    passages = [["a b c", "d e f", "a b c"], ["g h i " * 9, "a b c"], ["j k l"]]
    spark.createDataFrame([(i, p) for i, p in enumerate(passages)], "doc_id long, parts array<string>").coalesce(1).write.parquet(f"{scratch}/docs")
    read = spark.read.parquet(f"{scratch}/docs")
    split = read.select("doc_id", F.explode("parts").alias("text"))
    both = split.unionByName(split.join(read.select("doc_id"), "doc_id"))
    items = spark.createDataFrame([(1, "j k l")], "item_id long, text string")
    unique = sorted({t for p in passages for t in p})
    for frame, copies in ((split, 1), (both, 2)):
        assert sorted(r["text"] for r in drop_copies(frame).collect()) == unique
        assert sorted(r["text"] for r in drop_near_duplicates(frame).collect()) == unique
        clean = sorted(t for p in passages for t in p if t != "j k l")
        assert sorted(r["text"] for r in drop_contaminated(frame, items).collect()) == sorted(clean * copies)


def test_stages_keep_columns_and_accept_empty_tables(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    stages = {
        drop_copies: len({lower(t) for _, t in ROWS}),
        drop_near_duplicates: 12,
        lambda d: drop_contaminated(d, items): len(ROWS),
        lambda d: drop_toxic(d, labels): len(ROWS),
    }
    for stage, left in stages.items():
        kept = stage(docs)
        assert kept.columns == docs.columns and kept.count() == left
        assert stage(nothing).count() == 0


def near_brute_force(rows, width):
    sets = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append((i, {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(len(w), 1)))}))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    ids = lambda a: min((sets[b][0] for b in range(len(sets)) if root[b] == root[a] and sets[b][0] is not None), default=None)
    return Counter((i, len(s), ids(a) if s else i) for a, (i, s) in enumerate(sets))


def test_near_copies_match_brute_force(spark, docs):
    got = near_duplicates(docs, width=4).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == near_brute_force(ROWS, 4)
    draw, rows = random.Random(5), []
    for family in range(12):
        words = prose(family, 120).split()
        for member in range(12):
            # Drifting copies: neighbours are similar, the first and the last are not.
            words[draw.randrange(120)] = f"new{family}-{member}"
            rows.append((100 * family + member, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(table, width=4).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == near_brute_force(rows, 4)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_benchmark_passages(spark, docs):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(LONG))
    items = [(1, " ".join(words[40:60])), (2, "one"), (3, None), (4, ""), (5, " ".join(words[10:22]) + " other")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in contamination(docs, benchmark).collect()}
    assert {(1, 300, 20, ("1",), True), (3, 300, 20, ("1",), True), (9, 2, 1, ("2",), True)} <= got
    assert {(5, 0, 0, (), False), (6, 0, 0, (), False), (12, 1, 0, (), False)} <= got
    close = find_passages(docs, benchmark, near=12).where("item = 5 and not phrase")
    assert close.count() > 0


def test_reworded_passages_are_found_without_their_rarest_word(spark):
    words = [f"w{i}" for i in range(13)]
    reworded = " ".join(["changed" if w == "w6" else w for w in words])
    # "w6" is the rarest word: one other text has it, and several have the others.
    texts = [reworded, "w6 alone", *[" ".join(reversed(words[:6])), " ".join(reversed(words[7:]))] * 3]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert find_passages(table, benchmark, near=12).where("not phrase").count() > 0


def test_shards(docs, nothing):
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == len(ROWS)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    assert {r["size"] for r in rows if r["doc_id"] in (5, 6)} == {1}
    assert shard_documents(nothing, 4).count() == 0


def test_bpe_equals_the_public_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(docs.sparkSession, path)
    for row in docs.select("text", bpe.encode("text").alias("ids")).select("*", bpe.decode("ids").alias("back")).collect():
        assert list(row["ids"]) == public.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_perfect_hash_is_minimal():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    found = PerfectHash(keys)
    assert sorted(map(found.slot, keys)) == list(range(3000))


def test_token_counts_match_a_plain_search(docs):
    scores = {p: -1.0 - 0.1 * i for i, p in enumerate([WORD_START, *"abcdefghinort", "one", WORD_START + "on", "two", "tw", "er", "river"])}
    vocabulary = UnigramVocabulary(scores)

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * vocabulary.byte_score, best[end - 1][1] - size)]
            ways += [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(max(end - 5, 0), end) if word[s:end] in scores]
            best.append(max(ways))
        return -best[-1][1]

    few = docs.where("doc_id != 12")
    for row in few.select("text", TokenCounter(docs.sparkSession, vocabulary).count("text").alias("n")).collect():
        assert row["n"] == (plain(WORD_START + row["text"].replace(" ", WORD_START)) if row["text"] else 0)


def test_token_counts_keep_white_space(spark):
    vocabulary = UnigramVocabulary({p: -1.0 for p in ("def", WORD_START, WORD_START * 3, WORD_START + "def", WORD_START + "x", "x")})
    cases = {"def x\n    x\n\tx": 8, "x\n\n": 3, "\n": 2, "  ": 1, "": 0}
    table = spark.createDataFrame(list(cases.items()), "text string, tokens long")
    got = table.select("tokens", TokenCounter(spark, vocabulary).count("text").alias("n")).collect()
    assert all(r["n"] == r["tokens"] for r in got)


def test_licence_notices(spark):
    texts = ["Prose.\nLicensed under the Apache License, Version 2.0.\nMore.", "A licence to print money", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [n["licence"] for n in r["notices"]] for r in find_licences(table).collect()}
    assert got == {0: ["Apache-2.0"], 1: [], 2: [], 3: []}


def test_licence_notices_inside_and_across_lines(spark):
    grant = dict(TEXTS)["MIT"]
    cases = [
        ("Prose.\nLicensed under CC BY-NC 4.0.\nMore.", ["CC-BY-NC-4.0"]),
        ("This project is free software, licensed under the MIT License by its authors.", ["MIT"]),
        ("Licensed under the Apache License,\nVersion 2.0. " * 2, ["Apache-2.0", "Apache-2.0"]),
        (f"Some words before. {grant.replace(', ', chr(10))} And after.", ["MIT"]),
        (dict(TEXTS)["BSD-3-Clause"].replace("the copyright holder", "Example Ltd"), ["BSD-3-Clause"]),
        (f"{BSD_CLAUSES} This software is provided as is.", ["BSD-2-Clause"]),
        (dict(TEXTS)["GPL-3.0"] + " Preamble", ["GPL-3.0"]),
        ("The software is under the table, and the license of the author is to copy the Software.", []),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: [n["licence"] for n in r["notices"]] for r in find_licences(table).collect()}
    assert got == {i: licences for i, (_, licences) in enumerate(cases)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("Example.org/es/", "block"), ("com/de/", "block")], "rule string, verdict string")
    urls = [
        (1, "http://a.EXAMPLE.org/es/1"), (2, "https://example.org/fr?x=/es/"), (3, "http://notexample.com/de/x#y"),
        (4, None), (5, "example.org/es/"), (6, "http://org"), (7, "http://net/de/"), (7, "http://net/de/"),
    ]
    got = [(r["page_id"], r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "example.org/es/", "block"), (2, "org/", "allow"), (3, "com/de/", "block"), (4, None, "allow"),
        (5, None, "allow"), (6, None, "allow"), (7, None, "allow"), (7, None, "allow"),
    ], key=str)


def test_toxicity_on_held_out_texts(spark):
    # "grumble" words stand for insults; they are made up for the test.
    rows = [(i, prose(i, 60) + (f" you grumble{i % 5} and grumbler{i % 3}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    held_out = model.score(table.where("doc_id >= 300")).select("document.toxic", "toxicity").collect()
    assert all((r["toxicity"] >= 0.7) == bool(r["toxic"]) for r in held_out)


def test_word_model_beats_single_word_counts(spark, docs, nothing):
    rows = [(i, prose(i % 37, 80)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_word_model(table.where("doc_id >= 60"))
    scores = model.score(table.where("doc_id < 60")).agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[1] < scores[0] < 0
    odd = model.score(docs).collect()
    assert len(odd) == len(ROWS) and all(math.isfinite(r["score"]) for r in odd)
    assert model.score(nothing).count() == 0


def test_word_model_learns_from_the_whole_word_before(spark):
    # Every cue has a reply of its own, and all cues end alike.
    draw = random.Random(7)
    rows = [(i, " ".join(f"cue{c}x reply{c}y" for c in draw.choices(range(40), k=60))) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_word_model(table.where("doc_id >= 20"))
    score, base = model.score(table.where("doc_id < 20")).agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.6 * base


def test_word_model_looks_up_rare_and_common_words_alike(spark):
    # Most words come once or twice, and some too often to be joined.
    rows = [(i, f"often seen rare{i // 2} words lone{i}") for i in range(40)] + [(40, None), (41, "often new words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_word_model(table.where("doc_id <> 41"))
    counts = Counter(word for i, text in rows if i != 41 for word in [*(text or "").split(), ""])
    tokens, places = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert (model.tokens, model.words) == (tokens, len(counts))
    scores = {r["doc_id"]: r for r in model.score(table).collect()}
    for i, text in rows:
        words = [*(text or "").split(), ""]
        assert (scores[i]["n_tokens"], scores[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert math.isclose(scores[i]["base_score"], sum(math.log10((counts[w] + 0.5) / places) for w in words))
    # A pair that was seen is likelier than its words alone, also where it was seen once.
    assert all(scores[i]["score"] > scores[i]["base_score"] for i in range(40))


def test_word_model_joins_words_without_gathering_them_on_the_driver(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = fit_word_model(session.createDataFrame([(i, "often seen words") for i in range(20)], "doc_id long, text string"), sweeps=1)
    gains = model._pair_gains(model.pairs)
    assert "Broadcast" not in gains._jdf.queryExecution().executedPlan().toString()
    assert gains.count() == 4


def test_tables_for_now_are_removed_with_all_that_was_shuffled(spark):
    root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path, "corpus")
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for folder in manager.localDirsString() for f in Path(folder).rglob("shuffle_*")}
    before = shuffled()
    with stored_for_now(spark.range(1000).repartition(7), "passing") as table:
        patience = time.monotonic() + 20
        while shuffled() - before and time.monotonic() < patience:
            time.sleep(0.1)
        assert not shuffled() - before
        assert table.count() == 1000 and list(root.glob("passing-*"))
    assert not list(root.glob("passing-*"))
