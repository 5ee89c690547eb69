"""Run one job from the command line, over a folder of Parquet tables or over files.

    python -m tessera <job> <tables-folder> [--out PATH] [--format parquet|json|csv] [--show N]
    python -m tessera <file-job> <path>... [same options]

Without ``--out`` the first ``--show`` rows (default 20) are printed.  The
session comes from ``spark-submit`` or, when started with plain Python, a
local session using all cores.  ``python -m tessera --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from tessera.operators import genres, logs, people, ratings, scores, sql_reports, text, udf
    from tessera.plans import active_users, model_selection, rating_report, recommender
    from tessera.sources import files, sinks
    from tessera.streaming import movie_scores, page_views, word_counts
    table = {}
    for module in (ratings, genres, sql_reports, text, people, scores, logs, active_users, udf, recommender,
                   model_selection, rating_report, word_counts, page_views, movie_scores, files, sinks):
        for name in dir(module):
            if name.endswith("_from_tables"):
                table[name[: -len("_from_tables")]] = getattr(module, name)
    return dict(sorted(table.items()))


def file_jobs() -> dict[str, tuple[str, Callable[..., DataFrame]]]:
    """Jobs over files: their paths in order, and a function of the session
    and those paths."""
    from tessera.operators import people
    from tessera.plans import high_scorers, log_ingest, recommender
    from tessera.sources import delimited
    return {
        "average_age": ("LINES", lambda spark, lines: people.average_age(
            delimited.read_space_ages(spark, lines))),
        "gender_height_stats": ("LINES", lambda spark, lines: people.gender_height_stats(
            delimited.read_space_heights(spark, lines))),
        "high_scorer_profiles": ("SCORES_JSON PEOPLE_PARQUET NEW_FOLDER", lambda spark, scores, folk, out:
                                 high_scorers.save_high_scorer_profiles(spark, scores, spark.read.parquet(folk), out)),
        "warehouse_high_scorers": ("PEOPLE_TEXT SCORES_TEXT DATABASE", high_scorers.warehouse_high_scorers),
        "page_log_ingest": ("LINES TABLE", log_ingest.ingest_page_logs),
        "als_recommend_all": ("RATINGS_LINES MOVIES_LINES REPORTS", lambda spark, ratings, movies, out:
                              recommender.run_recommender(
                                  spark, ratings, delimited.read_colon_movies(spark, movies), out)[1]),
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("paths", nargs="*")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry, over_files = jobs(), file_jobs()
    if args.list or not args.job:
        print("\n".join([*registry, *(f"{name} {paths}" for name, (paths, _) in over_files.items())]))
        return 0
    wanted = len(over_files[args.job][0].split()) if args.job in over_files else 1
    if args.job not in {*registry, *over_files} or len(args.paths) != wanted:
        parser.error(f"unknown job {args.job!r} or wrong number of paths; see --list")
    from tessera.session import build_session
    spark = SparkSession.getActiveSession() or build_session()
    job = over_files[args.job][1] if args.job in over_files else registry[args.job]
    result = job(spark, *args.paths)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
