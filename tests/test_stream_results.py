"""Kept results: bases, replays, restarts and late rows."""

import datetime as dt
import os

import pytest

from tessera.streaming import movie_scores, page_views, sources, word_counts
from tessera.streaming.results import KeptResult, latest, sums
from tessera.streaming.sources import PAGE_LOG_SCHEMA, page_log_stream
from tests.sql_check import assert_same_rows
from tests.test_streaming import DRAIN, drain, t, write_batch


def changes(spark, **counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def rows(kept, spark):
    return dict(map(tuple, kept.read(spark).collect()))


def test_bases_hold_all_earlier_batches(spark, scratch):
    kept = KeptResult(f"{scratch}/out", sums(["word"], ["n"]), every=3)
    for epoch in range(8):
        kept.write(changes(spark, a=1, **{f"w{epoch}": epoch}), epoch)
        assert rows(kept, spark) == {"a": epoch + 1} | {f"w{e}": e for e in range(epoch + 1)}
    files = kept.read(spark).inputFiles()
    assert files and all("/group=2/" in f for f in files)


def test_a_single_batch_is_not_merged_again(spark, scratch, capsys):
    kept = KeptResult(f"{scratch}/out", sums(["word"], ["n"]))
    batch = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "word string, n long")
    for epoch, shuffles in ((0, False), (1, True)):
        kept.write(batch, epoch)
        kept.read(spark).explain()
        assert ("Exchange" in capsys.readouterr().out) == shuffles
        assert kept.read(spark).dtypes == batch.dtypes
        assert rows(kept, spark) == {"a": epoch + 1, None: 2 * (epoch + 1), "": 3 * (epoch + 1)}


def test_replays_change_nothing(spark, scratch):
    """A batch comes again after a failure before, while or after it began a new group."""
    kept = KeptResult(f"{scratch}/out", sums(["word"], ["n"]), every=2)
    kept.write(changes(spark, a=1), 0)
    kept.write(changes(spark, a=2), 1)
    changes(spark, a=99).write.parquet(f"{scratch}/out/group=1/epoch=1")  # a base that was never published
    assert rows(kept, spark) == {"a": 3}
    for _ in range(2):
        kept.write(changes(spark, a=4, b=1), 2)
        assert rows(kept, spark) == {"a": 7, "b": 1}


def test_latest_values_win_over_the_base(spark, scratch):
    kept = KeptResult(f"{scratch}/out", latest(["word"], ["n"]), every=2)
    for epoch, batch in enumerate([{"a": 1, "b": 5}, {"a": 2}, {"c": 1}, {"a": 3}, {"c": 0}]):
        kept.write(changes(spark, **batch), epoch)
    assert rows(kept, spark) == {"a": 3, "b": 5, "c": 0}


@pytest.mark.parametrize("every", [1, 2])
def test_late_rows_and_restarts_after_a_merge(spark, scratch, every):
    src = f"{scratch}/in"
    os.makedirs(src)
    day = dt.date(2026, 12, 2)
    at = int(dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    for i, late in enumerate([0, 0, 40, 0, 1]):  # days before the log's own
        write_batch(spark, src, f"b{i}", [(day, at - late * 86_400_000, 1, 7, "search", "View")] * 2, PAGE_LOG_SCHEMA)
        drain(page_views.start_page_view_counts(page_log_stream(spark, src, max_files_per_trigger=1),
                                                f"{scratch}/out", f"{scratch}/ckpt", DRAIN, every=every))
    got = {r.event_date: r.n for r in page_views.read_page_view_counts(spark, f"{scratch}/out").collect()}
    assert got == {day: 6, day - dt.timedelta(40): 2, day - dt.timedelta(1): 2}


def test_newer_ratings_replace_older_ones(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    batches = [[(1, 7, 3.0, 100), (2, 7, 5.0, 100), (3, 8, None, 5)],
               [(1, 7, 4.0, 200), (2, 7, 1.0, 50), (2, 7, None, 100)],  # newer, late, tied with null
               [(1, 7, 4.0, 200), (3, 8, 2.0, 4)],                      # repeated, late
               [(2, 7, None, 300)]]
    want = [{7: (2, 4.0), 8: (1, None)}, {7: (2, 4.5), 8: (1, None)}, {7: (2, 4.5), 8: (1, None)},
            {7: (2, 4.0), 8: (1, None)}]
    for i, (batch, scores) in enumerate(zip(batches, want)):
        write_batch(spark, src, f"b{i}", batch, movie_scores.RATING_COLUMNS)
        stream = sources.parquet_stream(spark, src, movie_scores.RATING_COLUMNS)
        drain(movie_scores.start_movie_scores(stream, f"{scratch}/out", f"{scratch}/ckpt", DRAIN, every=2))
        got = movie_scores.read_movie_scores(spark, f"{scratch}/out").collect()
        assert {r.movie_id: (r.n_users, r.avg_rating) for r in got} == scores


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_streams_equal_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same_rows(movie_scores.stream_movie_scores_from_tables(spark, folder), folder,
                     movie_scores.STREAM_MOVIE_SCORES_SQL)
    assert_same_rows(word_counts.stream_socket_word_count_from_tables(spark, folder), folder,
                     word_counts.STREAM_SOCKET_WORD_COUNT_SQL)


def test_intervals_print_their_most_frequent_words(spark, scratch, capsys):
    src = f"{scratch}/in"
    os.makedirs(src)
    write_batch(spark, src, "b0", [(1, "f", t(4, 999_999), "old"), (2, "f", t(5), "x y"), (3, "f", t(9), "x\nz")],
                sources.TEXT_LINE_SCHEMA)
    drain(word_counts.start_interval_counts(sources.text_line_stream(spark, src), f"{scratch}/out",
                                            f"{scratch}/ckpt", 5, DRAIN, show=3))
    printed = capsys.readouterr().out
    assert "|x " in printed and "old" not in printed
    assert sorted((r.batch_start.second, r.word, r.n) for r in
                  word_counts.read_per_second_counts(spark, f"{scratch}/out").collect()) == [
        (0, "old", 1), (5, "x", 1), (5, "x\nz", 1), (5, "y", 1)]
