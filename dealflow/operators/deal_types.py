"""Deal types suggested from a report's other fields."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import ensure_checkpoint_dir


def _words(col: str):
    return F.split(F.lower(F.coalesce(col, F.lit(""))), r"[^\p{L}\p{N}]+")


def suggest_types(reports: DataFrame, features: int = 1 << 14) -> DataFrame:
    """Per report: ``deal_type`` and ``suggested_type``, the lower-cased type
    that a logistic regression over the words of title and summary finds
    likeliest. Words of the title count apart from those of the summary.

    Reports are halved by a hash of their ID, and each half is judged by a model
    of the other half, so a report's own type has no part in its suggestion. A
    half whose other half has no types gets the most frequent type of all.
    Without any type there are no rows."""
    ensure_checkpoint_dir(reports.sparkSession)
    words = F.concat(F.transform(_words("title"), lambda w: F.concat(F.lit("title "), w)), _words("summary"))
    rows = reports.select("report_id", "deal_type", F.lower("deal_type").alias("type"), words.alias("words"),
                          F.pmod(F.xxhash64("report_id"), F.lit(2)).alias("half"))
    rows = HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="features").transform(rows).drop("words").checkpoint()
    # Types are a short list of values; reports aren't collected.
    counts = rows.where("type != ''").groupBy("type").agg(F.count("*").alias("n")).sort(F.desc("n"), "type").collect()
    types = [r["type"] for r in counts]
    if not types:
        return rows.select("report_id", "deal_type", F.col("type").alias("suggested_type")).limit(0)
    number = F.array_position(F.lit(types), F.col("type")) - 1
    labelled = rows.where("type != ''").withColumn("label", number.cast("double"))
    judged = []
    for half in (0, 1):
        own, others = rows.where(F.col("half") == half), labelled.where(F.col("half") != half)
        if others.isEmpty():
            judged.append(own.withColumn("prediction", F.lit(0.0)))
        else:
            judged.append(LogisticRegression(maxIter=30, regParam=0.01).fit(others).transform(own))
    found = judged[0].select("report_id", "deal_type", "prediction").union(judged[1].select("report_id", "deal_type", "prediction"))
    return found.select("report_id", "deal_type", F.element_at(F.lit(types), F.col("prediction").cast("int") + 1).alias("suggested_type"))
