"""Every named result with reference SQL equals that SQL run in DuckDB.

The odd snapshot carries nulls, repeated rows, repeated keys and spelling
variants, so it exercises the edge rules of each result. The brute-force
pair SQL of the near-duplicate join runs on the smallest snapshot instead.
"""

from __future__ import annotations

import pytest

from bazaarlens import jobs
from bazaarlens.reference import reference_sql

from conftest import duck_over
from helpers import assert_same_rows

SQL = reference_sql()
SMALL_ONLY = {"near_duplicate_descriptions"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001" if name in SMALL_ONLY else f"{data_dir}/odd"
    want = duck_over(folder).sql(SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, want)


def test_columns_follow_reference(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duck_over(folder)
    for name in ["demand_funnel", "market_comparison", "city_liquidity", "catalog_score"]:
        want = [d[0] for d in con.sql(SQL[name]).description]
        assert getattr(jobs, name)(spark, folder).columns == want
