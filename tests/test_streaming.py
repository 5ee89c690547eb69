import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tessera.streaming import movie_scores, page_views, sources, word_counts
from tessera.streaming.sources import PAGE_LOG_SCHEMA, TEXT_LINE_SCHEMA, page_log_stream, text_line_stream

DRAIN = {"availableNow": True}


def jvm_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return trimmed.split(" ") if trimmed else []


def write_batch(spark, folder, name, rows, schema):
    """Add one Parquet file ``name`` to the streamed folder."""
    staging = tempfile.mkdtemp(prefix="tessera-stage-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def t(sec, micros=0):
    return dt.datetime(2026, 12, 1, 0, 0, sec, micros, tzinfo=dt.timezone.utc)


def drain(q):
    q.awaitTermination()
    assert q.exception() is None


def test_per_second_counts_reset_each_second_and_survive_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    rows0 = [(1, "f", t(0), "a b a"), (2, "f", t(1, 5), "a c")]
    write_batch(spark, src, "b0", rows0, TEXT_LINE_SCHEMA)
    drain(word_counts.start_per_second_counts(text_line_stream(spark, src, max_files_per_trigger=1),
                                              out, ckpt, DRAIN))
    # the second file holds a late line of second 1 and a new second
    rows1 = [(3, "f", t(1, 9), "c  c"), (4, "f", t(2), "")]
    write_batch(spark, src, "b1", rows1, TEXT_LINE_SCHEMA)
    drain(word_counts.start_per_second_counts(text_line_stream(spark, src, max_files_per_trigger=1),
                                              out, ckpt, DRAIN))
    drain(word_counts.start_per_second_counts(text_line_stream(spark, src, max_files_per_trigger=1),
                                              out, ckpt, DRAIN))  # nothing new: no repeats
    got = {(r.batch_start.replace(tzinfo=None) if r.batch_start.tzinfo else r.batch_start, r.word): r.n
           for r in word_counts.read_per_second_counts(spark, out).collect()}
    want = Counter()
    for _, _, ts, line in rows0 + rows1:
        for w in jvm_tokens(line):
            want[(ts.replace(microsecond=0, tzinfo=None), w)] += 1
    assert got == dict(want)
    assert got[(dt.datetime(2026, 12, 1, 0, 0, 0), "a")] == 2
    assert got[(dt.datetime(2026, 12, 1, 0, 0, 1), "a")] == 1


def test_running_totals_equal_batch_word_count(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    all_lines = []
    for i, chunk in enumerate([["a b", " a"], ["b b", ""], ["  ", "c a"]]):
        rows = [(i * 10 + j, "f", t(i), s) for j, s in enumerate(chunk)]
        all_lines += chunk
        write_batch(spark, src, f"b{i}", rows, TEXT_LINE_SCHEMA)
        drain(word_counts.start_running_totals(text_line_stream(spark, src, max_files_per_trigger=1),
                                               out, ckpt, DRAIN))
    got = {r.word: r.n for r in word_counts.read_running_totals(spark, out).collect()}
    assert got == dict(Counter(w for s in all_lines for w in jvm_tokens(s)))


def test_page_views_count_late_rows_by_event_day(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    day = 86_400_000
    base = int(dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    d = dt.date
    write_batch(spark, src, "b0", [(d(2026, 12, 2), base + 5, 1, 7, "search", "View"),
                                   (d(2026, 12, 2), base + 6, 1, None, "search", "View")], PAGE_LOG_SCHEMA)
    drain(page_views.start_page_view_counts(page_log_stream(spark, src, max_files_per_trigger=1),
                                            out, ckpt, DRAIN))
    write_batch(spark, src, "b1", [(d(2026, 12, 5), base + 1, 2, 7, "email", "View"),
                                   (d(2026, 12, 5), base - day, 2, 7, "email", "View"),
                                   (d(2026, 12, 5), base + 2, 2, 7, "email", "view")], PAGE_LOG_SCHEMA)
    drain(page_views.start_page_view_counts(page_log_stream(spark, src, max_files_per_trigger=1),
                                            out, ckpt, DRAIN))
    got = sorted(map(tuple, page_views.read_page_view_counts(spark, out).collect()))
    assert got == [(d(2026, 12, 1), 7, 1), (d(2026, 12, 2), 7, 2)]


def test_event_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.range(1).select(page_views.utc_event_date(F.lit(1_764_547_200_000)).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2025, 12, 1)


def test_batch_preview_prints_top_words(spark, scratch, capsys):
    src, rec = f"{scratch}/in", f"{scratch}/rec"
    os.makedirs(src)
    write_batch(spark, src, "b0", [(1, "f", t(0), "x y x")], TEXT_LINE_SCHEMA)
    drain(word_counts.start_batch_preview(text_line_stream(spark, src), f"{scratch}/ckpt", 10, DRAIN,
                                          record_to=rec))
    assert "-- batch 0" in capsys.readouterr().out
    assert sorted(map(tuple, spark.read.parquet(rec).select("word", "n").collect())) == [("x", 2), ("y", 1)]


def test_running_totals_with_rocksdb_state(spark, scratch):
    from tessera.session import CLUSTER_DEFAULTS
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_DEFAULTS[key])
    try:
        src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
        os.makedirs(src)
        for i, chunk in enumerate([["a b a"], ["b", "c  "]]):
            write_batch(spark, src, f"b{i}", [(i, "f", t(i), s) for s in chunk], TEXT_LINE_SCHEMA)
            drain(word_counts.start_running_totals(text_line_stream(spark, src, max_files_per_trigger=1),
                                                   out, ckpt, DRAIN))
    finally:
        spark.conf.set(key, before)
    got = {r.word: r.n for r in word_counts.read_running_totals(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_replayed_batch_replaces_its_output(spark, scratch):
    lines = spark.createDataFrame([(1, "f", t(0), "a a b")], TEXT_LINE_SCHEMA)
    def write(batch, epoch):
        kept.write(word_counts.per_second_batch_counts(batch), epoch)

    kept = word_counts.per_second_result(f"{scratch}/out")
    write(lines, 0)
    write(lines, 0)  # the same epoch again, as after a failure before the commit
    write(spark.createDataFrame([(2, "f", t(0, 5), "a")], TEXT_LINE_SCHEMA), 1)
    got = {r.word: r.n for r in word_counts.read_per_second_counts(spark, f"{scratch}/out").collect()}
    assert got == {"a": 3, "b": 1}


def test_page_views_keep_rows_however_late(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    day = 86_400_000
    base = int(dt.datetime(2026, 12, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    d = dt.date
    write_batch(spark, src, "b0", [(d(2026, 12, 10), base + 5, 1, 7, "search", "View"),
                                   (d(2026, 12, 10), base + 6, 1, 8, "search", "View")], PAGE_LOG_SCHEMA)
    drain(page_views.start_page_view_counts(page_log_stream(spark, src, max_files_per_trigger=1),
                                            out, ckpt, DRAIN))
    write_batch(spark, src, "b1", [(d(2026, 12, 11), base - 40 * day, 2, 7, "email", "View"),
                                   (d(2026, 12, 11), base + 7, 3, 7, "email", "View")], PAGE_LOG_SCHEMA)
    drain(page_views.start_page_view_counts(page_log_stream(spark, src, max_files_per_trigger=1),
                                            out, ckpt, DRAIN))
    got = sorted(map(tuple, page_views.read_page_view_counts(spark, out).collect()))
    assert got == [(d(2026, 10, 31), 7, 1), (d(2026, 12, 10), 7, 2), (d(2026, 12, 10), 8, 1)]


def test_compact_snapshot_equals_epoch_reading(spark, scratch):
    def write(batch, epoch):
        kept.write(word_counts.per_second_batch_counts(batch), epoch)

    kept = word_counts.per_second_result(f"{scratch}/out")
    write(spark.createDataFrame([(1, "f", t(0), "a b a")], TEXT_LINE_SCHEMA), 0)
    write(spark.createDataFrame([(2, "f", t(0, 9), "a")], TEXT_LINE_SCHEMA), 1)
    live = word_counts.read_per_second_counts(spark, f"{scratch}/out")
    snap = word_counts.compact_snapshot(live, f"{scratch}/snap")
    assert sorted(map(tuple, snap.collect())) == sorted(map(tuple, live.collect()))


def test_plain_text_files_arrive_once(spark, scratch):
    os.makedirs(f"{scratch}/in")
    def load():
        stream = sources.plain_text_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        drain(stream.writeStream.format("parquet").option("path", f"{scratch}/out")
              .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    for name, text in (("a.txt", "one\n\n two\r\n"), ("b.txt", "one\n")):
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
        load()
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    assert got == [("a.txt", ""), ("a.txt", " two\r"), ("a.txt", "one"), ("b.txt", "one")]


def assert_reads_table_of_files(spark, folder, table, schema, rows, query, want):
    """``query`` gives ``want`` over a table kept as one file and as a folder of files."""
    for kind in ("one", "many"):
        os.makedirs(f"{folder}/{kind}")
    write_batch(spark, f"{folder}/one", table, rows, schema)
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/many/{table}.parquet")
    for kind in ("one", "many"):
        assert sorted(map(tuple, query(spark, f"{folder}/{kind}").collect())) == want


LINES = [(1, "f", t(0), "a b a"), (2, "f", t(0, 5), "b"), (3, "f", t(6), "a")]


def test_batch_preview_reads_a_table_of_files(spark, scratch):
    assert_reads_table_of_files(spark, scratch, "text_lines", TEXT_LINE_SCHEMA, LINES,
                                word_counts.stream_batch_preview_from_tables, [(0, "a", 3), (0, "b", 2)])


def test_movie_scores_read_a_table_of_files(spark, scratch):
    rows = [(1, 1, 4.0, 10), (1, 1, 2.0, 20), (2, 1, 3.0, 5)]
    assert_reads_table_of_files(spark, scratch, "ratings", movie_scores.RATING_COLUMNS, rows,
                                movie_scores.stream_movie_scores_from_tables, [(1, 2, 2.5)])


def test_page_views_read_a_table_of_files(spark, scratch):
    day = dt.date(1970, 1, 1)
    rows = [(day, 5, 1, 7, "search", "View"), (day, 6, 2, 7, "email", "View")]
    assert_reads_table_of_files(spark, scratch, "page_logs", PAGE_LOG_SCHEMA, rows,
                                page_views.stream_page_views_from_tables, [(day, 7, 2)])


def test_interval_counts_read_a_table_of_files(spark, scratch):
    def query(spark, folder):
        counts = word_counts.stream_socket_word_count_from_tables(spark, folder)
        return counts.select(F.second("batch_start"), "word", "n")

    assert_reads_table_of_files(spark, scratch, "text_lines", TEXT_LINE_SCHEMA, LINES, query,
                                [(0, "a", 2), (0, "b", 2), (5, "a", 1)])


def test_per_second_counts_read_a_table_of_files(spark, scratch):
    def query(spark, folder):
        return word_counts.stream_word_count_from_tables(spark, folder).select(F.second("batch_start"), "word", "n")

    assert_reads_table_of_files(spark, scratch, "text_lines", TEXT_LINE_SCHEMA, LINES, query,
                                [(0, "a", 2), (0, "b", 2), (6, "a", 1)])


def test_running_totals_read_a_table_of_files(spark, scratch):
    assert_reads_table_of_files(spark, scratch, "text_lines", TEXT_LINE_SCHEMA, LINES,
                                word_counts.stream_word_totals_from_tables, [("a", 3), ("b", 2)])
