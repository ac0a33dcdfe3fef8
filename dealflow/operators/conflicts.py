"""Where reports of one deal contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions import strip_ws_sql
from dealflow.functions.valuation import stated_value
from dealflow.operators.consolidate import consolidate
from dealflow.schema import DEAL_KEY

FIELDS = ["deal_type", "diseases", "deal_value", "upfront"]


def statements() -> Column:
    """What a report's cells state, as an array of ``field``, ``cell`` and
    ``states``, by which cells are compared. Cells that state nothing are left out."""
    areas = F.expr(f"array_sort(array_distinct(filter(transform(split(diseases, ';'), x -> lower({strip_ws_sql('x')})), x -> x != '')))")
    stated = {"deal_type": F.nullif(F.lower("deal_type"), F.lit("")), "diseases": F.when(F.size(areas) > 0, F.to_json(areas))}
    for c in ("deal_value", "upfront"):
        value = stated_value(c)
        stated[c] = F.concat_ws(" ", value["currency"], value["amount"].cast("string"))
    return F.filter(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("cell"), F.nullif(stated[c], F.lit("")).alias("states"))
                              for c in FIELDS]), lambda s: s["states"].isNotNull())


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Each statement of a deal's reports in a field where they make several:
    the smallest cell that makes it, how many reports do, and whether the report
    that consolidation shows is among them. ``reports`` are dated prepared ones;
    deals without both partners are left out."""
    known = reports.where("partner_a != '' AND partner_b != ''")
    made = known.select(*DEAL_KEY, "report_id", F.explode(statements()).alias("s")).groupBy(*DEAL_KEY, "s.field", "s.states", "report_id").agg(
        F.min("s.cell").alias("cell"))
    made = made.groupBy(*DEAL_KEY, "field", "states").agg(F.min("cell").alias("value"), F.count("*").alias("reports"))
    shown = consolidate(known, merge_links=False, columns=FIELDS).select(*DEAL_KEY, F.explode(statements()).alias("s")).select(
        *DEAL_KEY, "s.field", "s.states", F.lit(True).alias("shown"))
    several = made.groupBy(*DEAL_KEY, "field").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return made.join(several, [*DEAL_KEY, "field"]).join(shown, [*DEAL_KEY, "field", "states"], "left").select(
        *DEAL_KEY, "field", "value", "reports", F.coalesce("shown", F.lit(False)).alias("shown"))
