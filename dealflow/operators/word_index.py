"""A word index of reports, and searches that rank reports by relevance.

The index is a folder with two tables. ``reports`` has a row for each report
with its deal key and number of words. ``postings`` has, for each word, the
reports that hold it with how often they do, in blocks of bounded size, since a
common word occurs in nearly all reports. Each file stores its blocks in the order
of their words, so a search reads only the parts of the files that hold its words.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.schema import DEAL_KEY, SEARCH_COLS

WORD = r"[\p{L}\p{Nd}]+"
# Reports for each block of a posting list, as a power of 2.
BLOCK_BITS = 13
# Reports for each file of posting lists, as a power of 2.
FILE_BITS = 15


def write_index(reports: DataFrame, folder: str) -> None:
    """Index the words of all prepared ``reports`` in the new ``folder``. Repeated
    rows are indexed each time.

    A report's words are counted in its own row, and tasks get a block of reports
    or two, so more reports make more tasks, not larger ones."""
    spark = reports.sparkSession
    found = F.concat(*[F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(f"({WORD})")) for c in SEARCH_COLS])
    words = F.array_sort(F.transform(found, F.lower))
    # Numbers given to rows must not change, so they are stored before use.
    numbered = reports.select("report_id", *DEAL_KEY, words.alias("words")).withColumn("row", F.monotonically_increasing_id())
    numbered.withColumn("length", F.size("words")).write.parquet(f"{folder}/reports")
    stored = spark.read.parquet(f"{folder}/reports")
    every = stored.count()
    dealt = stored.where("length > 0").select("row", "length", "words", F.shiftright("row", BLOCK_BITS).alias("block")).repartitionByRange(
        (every >> BLOCK_BITS) + 1, "block")
    # Equal words are neighbours: each first one starts a stretch.
    starts = dealt.withColumn("starts", F.expr("filter(sequence(0, length - 1), i -> get(words, i) IS DISTINCT FROM get(words, i - 1))"))
    counted = F.expr("transform(starts, (s, i) -> struct(get(words, s) AS word, coalesce(get(starts, i + 1), length) - s AS times))")
    blocks = starts.select("block", "row", "length", F.explode(counted).alias("w")).groupBy("block", F.col("w.word").alias("word")).agg(
        F.count("*").alias("reports"), F.collect_list(F.struct("row", "length", "w.times")).alias("entries"))
    # Dealt by hash, since common words have far larger blocks than others.
    blocks.select("word", "block", "reports", "entries").repartition((every >> FILE_BITS) + 1, "word", "block").sortWithinPartitions(
        "word", "block").write.parquet(f"{folder}/postings")


def ranked_search(spark: SparkSession, folder: str, words: list[str], k: float = 1.2, b: float = 0.75) -> DataFrame:
    """The deals whose reports hold any of ``words``, the most relevant first:
    deal key, ``report_id`` and ``relevance`` of the deal's most relevant report
    (BM25 with the parameters ``k`` and ``b``). ``folder`` is an index written by
    ``write_index``. Case, order and repetition of the words don't matter."""
    wanted = sorted({w.lower() for w in words})
    reports = spark.read.parquet(f"{folder}/reports")
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    every = reports.agg(F.struct(F.count("*").alias("all"), F.avg("length").alias("mean"))).scalar()
    holding = postings.groupBy("word").agg(F.sum("reports").alias("holding"))
    # A row for each word asked for.
    rarity = holding.withColumn("every", every).select(
        "word", "every.mean", F.log(1 + (F.col("every.all") - F.col("holding") + 0.5) / (F.col("holding") + 0.5)).alias("rarity"))
    hits = postings.select("word", F.explode("entries").alias("e")).join(F.broadcast(rarity), "word")
    often = F.col("e.times") * (k + 1) / (F.col("e.times") + k * (1 - b) + k * b * F.col("e.length") / F.col("mean"))
    # Added up in one order, so that equal reports are equally relevant.
    parts = [F.coalesce(F.max(F.when(F.col("word") == w, F.col("rarity") * often)), F.lit(0.0)) for w in wanted]
    scored = hits.groupBy("e.row").agg(reduce(add, parts, F.lit(0.0)).alias("relevance"))
    best = F.struct((-F.col("relevance")).alias("r"), "report_id")
    deals = reports.select("row", "report_id", *DEAL_KEY).join(scored, "row").groupBy(*DEAL_KEY).agg(F.min(best).alias("best"))
    return deals.select(*DEAL_KEY, "best.report_id", (-F.col("best.r")).alias("relevance")).orderBy(
        F.desc("relevance"), *DEAL_KEY)
