"""Jobs over the plain-text corpus (``text_lines``) and the shared ``blocklist``.

Words are those of :func:`keelson.functions.split_words`. Counting explodes words inside the scan
stage and aggregates partially before the shuffle, so the shuffle carries one row per distinct
word per task; a very frequent word never concentrates in one task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keelson.functions.text import append_marker, is_blank, split_words, word_total
from keelson.operators.joins import drop_listed
from keelson.operators.layout import route_by_key, with_partition_id
from keelson.operators.ordering import sort_into_ranges, with_gap_free_index
from keelson.operators.sketches import heavy_hitters
from keelson.session import new_output_folder
from keelson.sources.tables import read_table, sliced_list

# DuckDB definition of the corpus words, shared by the job statements below.
WORDS_SQL = """
WITH words AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
"""


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per word occurrence."""
    return lines.select(F.explode(split_words(F.col(line))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """One row per distinct word with its number of occurrences."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _stored(df: DataFrame, spark: SparkSession, label: str, out: str | None) -> DataFrame:
    target = out or new_output_folder(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


WORD_COUNT_SQL = WORDS_SQL + "SELECT word, count(*) AS cnt FROM words GROUP BY word"


def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count every word of the corpus and store the counts as a table."""
    return _stored(count_words(read_table(spark, root, "text_lines")), spark, "word_count", out)


RANKED_WORD_COUNT_SQL = (
    WORDS_SQL
    + """SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)"""
)


def rank_words(lines: DataFrame) -> DataFrame:
    """Words with count and gap-free 1-based rank (count descending, then word), in rank order.

    The ranking is a range-partitioned sort plus per-partition offsets, so even a vocabulary of
    billions of junk tokens is never ranked in a single task.
    """
    counts = count_words(lines)
    ranked = sort_into_ranges(counts, [F.col("cnt").desc(), F.col("word").asc()], None, "_pos")
    return ranked.select("word", "cnt", (F.col("_pos") + F.lit(1)).alias("rank"))


def ranked_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank all words by falling frequency and store the ranking in rank order."""
    return _stored(rank_words(read_table(spark, root, "text_lines")), spark, "ranked_word_count", out)


BLOCKED_WORD_COUNT_SQL = (
    WORDS_SQL
    + """SELECT word, count(*) AS cnt FROM words
WHERE word NOT IN (SELECT entry FROM blocklist WHERE entry IS NOT NULL)
GROUP BY word"""
)


def blocked_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts without the words listed on the blocklist (exact, case-sensitive match).

    Counting first shrinks the data to one row per distinct word before the anti join with the
    broadcast list.
    """
    counts = count_words(read_table(spark, root, "text_lines"))
    return drop_listed(counts, "word", read_table(spark, root, "blocklist"), "entry")


BLOCKLIST_FILTER_SQL = """
SELECT line_id, line FROM text_lines
WHERE line NOT IN (SELECT entry FROM blocklist WHERE entry IS NOT NULL)"""


def blocklist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines that equal no blocklist entry."""
    lines = read_table(spark, root, "text_lines").select("line_id", "line")
    return drop_listed(lines, "line", read_table(spark, root, "blocklist"), "entry")


FILTER_LINES_CONTAINING_SQL = "SELECT line_id, line FROM text_lines WHERE contains(line, 'shi')"


def lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    """Lines containing ``needle`` as a case-sensitive substring (pushed to the Parquet scan)."""
    return lines.where(F.col("line").contains(needle))


def filter_lines_containing(spark: SparkSession, root: str, needle: str = "shi") -> DataFrame:
    """Corpus lines that contain ``needle``."""
    return lines_containing(read_table(spark, root, "text_lines").select("line_id", "line"), needle)


MAP_ROWS_SQL = "SELECT line_id, line || '~1' AS value FROM text_lines"


def map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus line with the marker '~1' appended, unchanged otherwise."""
    lines = read_table(spark, root, "text_lines")
    return lines.select("line_id", append_marker("line", "~1").alias("value"))


LINE_INDEX_SQL = """
SELECT line_id, row_number() OVER (ORDER BY path, line_no, line_id) - 1 AS idx FROM text_lines"""


def line_index(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free 0-based position of every line in (path, line_no, line_id) order."""
    lines = read_table(spark, root, "text_lines").select("line_id", "path", "line_no")
    order = [F.col("path"), F.col("line_no"), F.col("line_id")]
    return with_gap_free_index(lines, order, ["line_id"], "idx")


REPEATED_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT path) AS files FROM text_lines
WHERE regexp_matches(line, '[^\\x00-\\x20]')
GROUP BY line HAVING count(*) >= 2"""


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank line texts occurring at least twice, with copies and distinct files.

    Counted per (line, path) first and then per line, so both levels combine partially.
    """
    lines = read_table(spark, root, "text_lines").where(~is_blank("line"))
    per_file = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_file.groupBy("line").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_line.where(F.col("copies") >= 2)


FILE_LINE_STATS_SQL = """
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '[^\\x00-\\x20]')) AS blank_lines,
       sum(CASE WHEN line = '' THEN 1 WHEN rtrim(line, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(line, ' '), ' ')) END)::BIGINT AS words
FROM text_lines GROUP BY path"""


def file_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, blank lines and words (counted without materialising the words)."""
    lines = read_table(spark, root, "text_lines")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank("line")).alias("blank_lines"),
        F.sum(word_total("line")).cast("bigint").alias("words"),
    )


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Words making up at least 1% of all words, found with a bounded-memory sketch.

    Words with a share of at least 1% are always returned, words below 0.5% never are, and
    counts are within 0.1% of the total (see :func:`keelson.operators.sketches.heavy_hitters`).
    """
    corpus_words = words(read_table(spark, root, "text_lines"))
    return heavy_hitters(corpus_words, "word", min_share=0.01, report_share=0.0075, candidates=1000)


MAP_PARTITIONS_WITH_INDEX_SQL = """
SELECT line_id, (((line_id % 4) + 4) % 4)::INT AS pid, line || '~' AS value FROM text_lines"""


def map_partitions_with_index(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """Route lines to partition ``line_id mod 4`` and tag each with the partition holding it."""
    lines = read_table(spark, root, "text_lines").select("line_id", "line")
    routed = with_partition_id(route_by_key(lines, "line_id", partitions), "pid")
    return routed.select("line_id", "pid", append_marker("line", "~").alias("value"))


CORPUS_WORDS_SQL = """
SELECT line_id, pos, word FROM (
  SELECT line_id, generate_subscripts(w, 1) - 1 AS pos, unnest(w) AS word FROM (
    SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END AS w
    FROM text_lines))"""


def corpus_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence: the line it came from and its 0-based place in the line."""
    lines = read_table(spark, root, "text_lines").select("line_id", "line")
    return lines.select("line_id", F.posexplode(split_words(F.col("line"))).alias("pos", "word")).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word"
    )


LITERAL_SLICES_SQL = """
WITH entries AS (
  SELECT row_number() OVER (ORDER BY added_at, entry) - 1 AS pos, entry, count(*) OVER () AS n FROM blocklist)
SELECT pos, entry, (((pos + 1) * 3 - 1) // n)::INT AS slice FROM entries"""


def literal_slices(spark: SparkSession, root: str, slices: int = 3) -> DataFrame:
    """The blocklist, held by the calling program, spread over contiguous slices with each entry's position."""
    rows = read_table(spark, root, "blocklist").orderBy("added_at", "entry").select("entry").collect()
    spread = sliced_list(spark, [r["entry"] for r in rows], "STRING", slices, "entry")
    return with_partition_id(spread, "slice")


@F.arrow_udf(StringType())
def _folded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Lower case in composed form, so that spellings and encodings of a word are equal."""
    for texts in batches:
        yield pa.array([None if t is None else unicodedata.normalize("NFC", t.lower()) for t in texts.to_pylist()], pa.string())


def corpus_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For each term the files that hold it, how often, and how telling that is (``cnt * ln(files / files with it)``).

    Terms are runs of letters, marks and numbers, whatever their case. Lines without a path belong to no file.
    """
    lines = read_table(spark, root, "text_lines").where("path IS NOT NULL")
    files = lines.agg(F.count_distinct("path").alias("files")).first()["files"]
    terms = F.regexp_extract_all(_folded(F.col("line")), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    counts = lines.select("path", F.explode(terms).alias("term")).groupBy("term", "path").agg(F.count(F.lit(1)).alias("cnt"))
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    weight = F.col("cnt") * F.ln(F.lit(float(files)) / F.col("with_term"))
    index = counts.join(spread, "term").select("term", "path", "cnt", weight.alias("weight"))
    return _stored(index.sortWithinPartitions("term", "path"), spark, "search_index", out)
