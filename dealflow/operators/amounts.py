"""Deal sizes: free-text values and upfront payments as currency and amount,
and the largest deals per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.money import amount, currency
from dealflow.schema import DEAL_KEY


def deal_amounts(deals: DataFrame) -> DataFrame:
    """Per deal: the typed deal value and upfront payment with the currency
    and amount each states (null when not stated as an amount)."""
    return deals.select(
        *DEAL_KEY, "report_id", "deal_value",
        currency("deal_value").alias("value_currency"), amount("deal_value").alias("value_amount"),
        "upfront",
        currency("upfront").alias("upfront_currency"), amount("upfront").alias("upfront_amount"),
    )


def largest_deals(deals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` deals with the largest stated value in each currency, ranked
    by amount, then by smallest report_id.

    Currencies are compared only with themselves (no exchange rates). The
    ``rank <= n`` filter over a window lets Spark keep only the top ``n`` rows
    per currency in every task before the shuffle, so a currency holding most
    deals never moves whole into one task.
    """
    amounts = deal_amounts(deals).where(F.col("value_amount").isNotNull())
    order = Window.partitionBy("value_currency").orderBy(F.col("value_amount").desc(), F.col("report_id").asc(),
                                                         *[F.col(k).asc() for k in DEAL_KEY])
    ranked = amounts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "value_currency", F.col("rank").cast("int").alias("rank"), *DEAL_KEY, "report_id", "deal_value", "value_amount")
