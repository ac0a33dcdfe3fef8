"""Organisation names that probably mean one organisation.

Names are compared by their core: letters and digits of their words, without a
closing legal form. Of two cores within ``k`` edits of each other, the longer one
holds at least one of ``k + 1`` pieces of the shorter one, at most ``k`` places
away. So cores are joined on such pieces, and only those that share one are
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions import sql_string
from dealflow.operators.metrics import canonical_name_sql

LEGAL_FORMS = ["inc", "ltd", "llc", "corp", "plc", "ag", "gmbh"]
# One edit is allowed for so many characters of the longer core.
LENGTH_PER_EDIT = 10


def named_deals(deals: DataFrame) -> DataFrame:
    """Each organisation's ``name`` in lower case with single spaces, its
    ``core``, and the number of ``deals`` that name it in either role."""
    both = F.array(*[F.expr(canonical_name_sql(c)) for c in ("partner_a", "partner_b")])
    names = deals.select(F.explode(F.array_distinct(both)).alias("name")).where("name != ''").groupBy("name").agg(
        F.count("*").alias("deals"))
    letters = F.expr(r"filter(transform(split(name, ' '), w -> regexp_replace(w, '[^\\p{L}\\p{Nd}]', '')), w -> w != '')")
    forms = ", ".join(map(sql_string, LEGAL_FORMS))
    core = F.expr(f"array_join(IF(size(words) > 1 AND element_at(words, -1) IN ({forms}), slice(words, 1, size(words) - 1), words), ' ')")
    return names.withColumn("words", F.when(F.col("name") != "", letters)).where(F.size("words") > 0).select("name", core.alias("core"), "deals")


def close_cores(cores: DataFrame) -> DataFrame:
    """Pairs ``core_a`` < ``core_b`` of different cores (one column ``core``) and
    their ``distance``, at most one edit for ``LENGTH_PER_EDIT`` characters of the
    longer one."""
    sized = cores.select("core", F.length("core").alias("size"))
    piece = f"i * short div (long div {LENGTH_PER_EDIT} + 1)"
    after = piece.replace("i *", "(i + 1) *")

    def pieces(rows: DataFrame) -> DataFrame:
        return rows.withColumn("i", F.explode(F.expr(f"sequence(0, long div {LENGTH_PER_EDIT})"))).withColumn(
            "at", F.expr(piece).cast("int")).withColumn("n", F.expr(f"{after} - {piece}").cast("int"))

    shorter = pieces(sized.withColumnRenamed("size", "short").withColumn(
        "long", F.explode(F.expr(f"sequence(short, short + short div {LENGTH_PER_EDIT - 1} + 1)"))).where(
        f"long >= {LENGTH_PER_EDIT} AND long - long div {LENGTH_PER_EDIT} <= short"))
    shorter = shorter.select(F.col("core").alias("a"), "long", "short", "i", F.expr("substring(core, at + 1, n)").alias("piece"))
    longer = pieces(sized.withColumnRenamed("size", "long").where(f"long >= {LENGTH_PER_EDIT}").withColumn(
        "short", F.explode(F.expr(f"sequence(long - long div {LENGTH_PER_EDIT}, long)"))))
    longer = longer.withColumn("k", F.expr(f"long div {LENGTH_PER_EDIT}").cast("int")).withColumn(
        "place", F.explode(F.expr("sequence(greatest(0, at - k), least(long - n, at + k))")))
    longer = longer.select(F.col("core").alias("b"), "long", "short", "i", F.expr("substring(core, place + 1, n)").alias("piece"))
    met = shorter.join(longer, ["long", "short", "i", "piece"]).where("a != b").select(
        F.least("a", "b").alias("core_a"), F.greatest("a", "b").alias("core_b"), "long").distinct()
    return met.withColumn("distance", F.levenshtein("core_a", "core_b")).where(
        f"distance <= long div {LENGTH_PER_EDIT}").select("core_a", "core_b", "distance")


def similar_organizations(deals: DataFrame) -> DataFrame:
    """Pairs of names, ``name_a`` < ``name_b``, whose cores are equal or differ by
    few edits, with their ``distance`` and the number of deals naming each."""
    names = named_deals(deals)
    a, b = (names.select(*[F.col(c).alias(f"{c}_{x}") for c in ("name", "core", "deals")]) for x in "ab")
    equal = a.join(b, F.col("core_a") == F.col("core_b")).where("name_a < name_b").withColumn("distance", F.lit(0))
    near = close_cores(names.select("core").distinct()).join(a, "core_a").join(b, "core_b")
    swapped = F.col("name_a") > F.col("name_b")
    near = near.select(*[F.when(swapped, F.col(y)).otherwise(F.col(x)).alias(x) for x, y in (
        ("name_a", "name_b"), ("name_b", "name_a"), ("deals_a", "deals_b"), ("deals_b", "deals_a"))], "distance")
    columns = ["name_a", "name_b", "distance", "deals_a", "deals_b"]
    return equal.select(*columns).union(near.select(*columns))
