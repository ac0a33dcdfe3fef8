"""Estimates stay within their bound, and clashing headers are refused."""

from __future__ import annotations

import pytest

from dealflow.operators.clean import rename_columns
from dealflow.plans import deals
from dealflow.plans.common import default_deals


def test_organization_estimate_is_within_two_percent(spark, sf001):
    exact = default_deals(spark, sf001).where("partner_a != ''").select("partner_a").distinct().count()
    assert deals.approx_organization_count(spark, sf001).first()[0] == pytest.approx(exact, rel=0.02)


def test_two_headers_for_one_column_are_refused(spark):
    sheet = spark.createDataFrame([("a", "b")], "`Lead Organization` string, lead_organization string")
    with pytest.raises(ValueError, match="Lead Organization.*lead_organization"):
        rename_columns(sheet)
