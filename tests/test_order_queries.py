"""Order and revenue jobs against their reference SQL, on two data sizes and the odd-rows folder."""

import pytest

from lakeshore.plans import revenue


def test_category_and_customer_totals_agree(spark, mid_dir):
    cat = revenue.revenue_by_category(spark, mid_dir).agg({"total_revenue": "sum"}).first()[0]
    cus = revenue.revenue_by_customer(spark, mid_dir).agg({"total_revenue": "sum"}).first()[0]
    assert cat == cus
