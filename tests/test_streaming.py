"""The ingest stream: exactly-once landing and increments across files, restarts and replays."""

import os

from pyspark.sql import functions as F

from tallyweave.operators.records import sum_by_key, to_records
from tallyweave.sources.streams import message_file_stream, parse_subscription
from tallyweave.sources.workspace import Workspace
from tallyweave.streaming.ingest import IngestStream, first_deliveries, read_deltas, read_landing, remember
from tallyweave.streaming.jobs import mirror_messages
from tests.builders import messages

# Messages in these tests are made up for the test, some malformed on purpose.
ROWS = [
    ("word_tally", 0, 1, 0, "a", "10"), ("word_tally", 0, 2, 0, "b", "20"), ("page_hits", 1, 1, 1, "a", "5"),
    ("sensor_ticks", 0, 1, 2, "s", "x"), ("word_tally", 0, 3, 3, "", "4"), ("Word_Tally", 0, 1, 3, "a", "100"),
    ("legacy_counts", 0, 1, 4, "a", "100"), ("word_tally", 0, 4, 5, "a", "-3"), ("word_tally", 0, 4, 5, "a", "-3"),
]


def totals(df):
    return {r["key"]: r["total"] for r in df.collect()}


def stage(spark, rows, folder):
    messages(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_subscription_parsing():
    assert parse_subscription("word_tally,page_hits,,word_tally,Word_Tally") == ["word_tally", "page_hits", "Word_Tally"]


def test_stream_over_several_files_and_restarts(spark, scratch):
    ws = Workspace(f"{scratch}/ws")
    source = f"{scratch}/log"
    ingest = IngestStream(ws)
    for part in (ROWS[:3], ROWS[3:6], ROWS[6:]):
        stage(spark, part, source)
        ingest.run_available(message_file_stream(spark, source))
    expected = totals(sum_by_key(to_records(messages(spark, ROWS))))
    assert totals(read_deltas(spark, ws).groupBy("key").agg(F.sum("total").alias("total"))) == expected
    landed = read_landing(spark, ws).select("topic", "partition", "offset").collect()
    assert len(landed) == len(set(landed)) == 5


def test_replayed_micro_batch_replaces_its_output(spark, scratch):
    ws = Workspace(scratch)
    ingest = IngestStream(ws)
    batch = to_records(messages(spark, ROWS))
    ingest.write_micro_batch(batch, 7)
    ingest.write_micro_batch(batch, 7)
    assert read_landing(spark, ws).count() == 5
    assert totals(read_deltas(spark, ws).groupBy("key").agg(F.sum("total").alias("total"))) == {
        "a": 12, "b": 20, "s": 1
    }


def test_empty_micro_batch_lands_nothing(spark, scratch):
    ws = Workspace(scratch)
    source = f"{scratch}/log"
    stage(spark, [("word_tally", 0, 1, 0, "", "1"), ("word_tally", 0, 2, 0, None, "1")], source)
    IngestStream(ws).run_available(message_file_stream(spark, source))
    assert not os.path.exists(f"{scratch}/landing")
    assert read_landing(spark, ws).count() == 0


def test_copies_across_restarts_count_once(spark, scratch):
    ws = Workspace(f"{scratch}/ws")
    source = f"{scratch}/log"
    ingest = IngestStream(ws)
    first = [("word_tally", 0, 1, 0, "a", "10"), ("word_tally", 0, 2, 1, "b", "1")]
    # The second file repeats message (word_tally, 0, 1) after a restart.
    second = [("word_tally", 0, 1, 0, "a", "10"), ("word_tally", 0, 3, 2, "a", "1")]
    for part in (first, second):
        stage(spark, part, source)
        ingest.run_available(message_file_stream(spark, source))
    assert totals(read_deltas(spark, ws).groupBy("key").agg(F.sum("total").alias("total"))) == {"a": 11, "b": 1}
    assert read_landing(spark, ws).count() == 3


def test_source_sink_neither_skips_nor_repeats(spark, scratch):
    ws = Workspace(f"{scratch}/ws")
    source = f"{scratch}/log"
    for part in (ROWS[:4], ROWS[4:]):
        stage(spark, part, source)
        out = mirror_messages(message_file_stream(spark, source), ["word_tally", "page_hits"], ws)
    ids = [(r["topic"], r["partition"], r["offset"]) for r in out.collect()]
    assert sorted(ids) == sorted({(t, p, o) for t, p, o, _, _, _ in ROWS if t in ("word_tally", "page_hits")})


def test_kafka_records_decode_to_messages(spark):
    from datetime import datetime

    from tallyweave.sources.streams import kafka_records_as_messages
    from tallyweave.sources.tables import TOPIC_MESSAGES

    # Made-up records in the Kafka source's column layout.
    raw = spark.createDataFrame(
        [
            (b"a", b"10", "word_tally", 3, 7, datetime(2026, 3, 2, 0, 0, 1)),
            (None, b"", "page_hits", 0, 1, datetime(2026, 3, 2, 0, 0, 2)),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages = kafka_records_as_messages(raw)
    assert messages.schema == TOPIC_MESSAGES
    decoded = [(r["key"], r["value"], r["offset"]) for r in messages.orderBy("offset").collect()]
    assert decoded == [(None, "", 1), ("a", "10", 7)]


def test_lagging_messages_land_however_the_stream_is_cut(spark, scratch):
    # Made-up messages: the second partition lags by hours, and its files come last.
    files = [
        [("word_tally", 0, 1, 5000, "a", "1")], [("word_tally", 0, 2, 9000, "a", "2"), ("word_tally", 0, 1, 5000, "a", "1")],
        [("word_tally", 1, 1, 10, "a", "4")], [("word_tally", 1, 1, 10, "a", "4"), ("word_tally", 1, 2, 20, "b", "8")],
    ]
    for order, name in ((files, "onward"), (files[::-1], "reversed")):
        ws, source = Workspace(f"{scratch}/{name}"), f"{scratch}/{name}-log"
        mirror = Workspace(f"{scratch}/{name}-mirror")
        for part in order[:2]:
            stage(spark, part, source)
        IngestStream(ws).run_available(message_file_stream(spark, source, max_files_per_trigger=1))
        mirror_messages(message_file_stream(spark, source, max_files_per_trigger=1), ["word_tally"], mirror)
        for part in order[2:]:
            stage(spark, part, source)
        IngestStream(ws).run_available(message_file_stream(spark, source, max_files_per_trigger=1))
        copied = mirror_messages(message_file_stream(spark, source, max_files_per_trigger=1), ["word_tally"], mirror)
        assert totals(read_deltas(spark, ws).groupBy("key").agg(F.sum("total").alias("total"))) == {"a": 7, "b": 8}
        assert read_landing(spark, ws).count() == copied.count() == 4


def test_many_copies_of_a_message_count_once(spark, scratch):
    ws = Workspace(scratch)
    hot = [("word_tally", 0, 1, 0, "hot", "5")] * 600
    IngestStream(ws).write_micro_batch(to_records(messages(spark, hot)), 0)
    assert totals(read_deltas(spark, ws)) == {"hot": 5}


def test_a_trigger_reads_only_the_hours_of_its_own_messages(spark, scratch):
    """Thousands of earlier triggers of other hours are not even listed."""
    known = f"{scratch}/known"
    for number in range(3000):
        os.makedirs(f"{known}/hour={number}/spark_batch={number}")
    batch = to_records(messages(spark, [("word_tally", 0, 1, 5000 * 720, "a", "1"), ("word_tally", 0, 2, 5001 * 720, "a", "1")]))
    remember(batch, known, 3000)
    again = first_deliveries(batch, known, 3001)
    assert again.count() == 0
    assert sorted(f.split("/hour=")[1].split("/")[0] for f in again.inputFiles()) == ["5000", "5001"]
    assert first_deliveries(batch, known, 3000).count() == 2


def test_messages_are_shuffled_once_to_find_repeats(spark, scratch):
    known = f"{scratch}/known"
    batch = to_records(messages(spark, [("word_tally", 0, 1, 5, "k", "1"), ("word_tally", 0, 2, 5, "k", "2")]))
    rows = spark.createDataFrame(batch.collect(), batch.schema)
    remember(rows.where(F.col("offset") == 1), known, 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = first_deliveries(rows.unionByName(rows), known, 1)
        assert [r["offset"] for r in new.collect()] == [2]
        plan = new._jdf.queryExecution().executedPlan().initialPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange for the messages, one for the index.
    assert plan.count("Exchange ") == 2
