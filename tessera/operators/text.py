"""Word, keyword and token statistics over text lines.

Lines are tokenized with :func:`tessera.functions.text.space_tokens`.  Word
counts explode tokens and aggregate partially per task, so very frequent
short words collapse to one row per task before the shuffle; length and
token totals are computed per line without building token arrays at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import (fold_case, space_token_count,
                                    space_token_length_total, space_tokens)
from tessera.functions.sketches import DEFAULT_LG_K, approx_distinct_texts
from tessera.operators.ranking import global_rank
from tessera.tables import read_table


def tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token (column ``word``), repeats kept."""
    return lines.select(F.explode(space_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct token, compared exactly as stored."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_ranking(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word counts with consecutive ranks by count descending, then word."""
    counts = word_count(lines, line_col)
    ranked = global_rank(counts, [F.desc("n"), F.asc("word")])
    return ranked.select("rank", "word", "n")


def keyword_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines counted by their lower-cased text, most frequent first."""
    return (lines.groupBy(fold_case(line_col).alias("keyword"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("keyword")))


def token_length_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Token count, total token length (code points) and mean length."""
    per_line = lines.select(space_token_count(line_col).alias("k"),
                            space_token_length_total(line_col).alias("len"))
    totals = per_line.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("n_tokens"),
                          F.coalesce(F.sum("len"), F.lit(0)).cast("long").alias("total_length"))
    return totals.select("n_tokens", "total_length",
                         F.when(F.col("n_tokens") > 0,
                                F.col("total_length") / F.col("n_tokens")).alias("avg_length"))


def line_tokens(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token with its line id and 0-based position."""
    return lines.select(F.col(id_col).alias("line_id"),
                        F.posexplode(space_tokens(line_col)).alias("position", "token")) \
                .select("line_id", F.col("position").cast("int").alias("position"), "token")


def word_step_count(lines: DataFrame, step: int = 3, line_col: str = "line") -> DataFrame:
    """Per token ``1 + step * (n - 1)``: a reduce that adds ``step`` per
    further occurrence, defined by its single-partition result and computed
    from the count so it does not depend on partitioning."""
    counts = word_count(lines, line_col)
    return counts.select("word", (F.lit(1) + F.lit(step) * (F.col("n") - 1)).cast("long").alias("score"))


def approx_distinct_words(lines: DataFrame, line_col: str = "line", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """HLL sketch estimate of distinct tokens (the empty token included),
    with the exact token count."""
    return tokens(lines, line_col).agg(
        approx_distinct_texts("word", lg_k).alias("distinct_words"),
        F.count(F.lit(1)).alias("n_tokens"))


# --- jobs over a table folder ---------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(_lines(spark, folder))


def word_ranking_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_ranking(_lines(spark, folder))


def keyword_frequency_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_frequency(read_table(spark, folder, "keyword_lines"))


def token_length_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return token_length_stats(_lines(spark, folder))


def line_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return line_tokens(_lines(spark, folder))


def word_step_count_from_tables(spark: SparkSession, folder: str, step: int = 3) -> DataFrame:
    return word_step_count(_lines(spark, folder), step)


def approx_distinct_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, folder))


# --- SQL stating each result, checked in DuckDB by the tests ---------------
# Tokens in DuckDB: a zero-length line is [''], an all-space line [], else the
# right-trimmed line split at every space.

TOKENS_SQL = """
SELECT line_id, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                            ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word
"""

WORD_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word ASC) AS rank, word, n
FROM ({WORD_COUNT_SQL})
"""

KEYWORD_FREQUENCY_SQL = """
SELECT lower(line) AS keyword, count(*) AS n FROM keyword_lines
GROUP BY lower(line) ORDER BY n DESC, keyword ASC
"""

TOKEN_LENGTH_STATS_SQL = f"""
SELECT count(*) AS n_tokens, coalesce(sum(length(word)), 0)::BIGINT AS total_length,
       CASE WHEN count(*) > 0 THEN sum(length(word)) / count(*) END AS avg_length
FROM ({TOKENS_SQL})
"""

LINE_TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END AS t
      FROM text_lines)
"""

WORD_STEP_COUNT_SQL = f"""
SELECT word, 1 + 3 * (count(*) - 1) AS score FROM ({TOKENS_SQL}) GROUP BY word
"""
