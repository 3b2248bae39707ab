"""Every named query equals its DuckDB reference SQL on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from shipflow.plans import queries as Q
from shipflow.plans.reference_sql import load_all

SQL = load_all()


@pytest.fixture(scope="module")
def odd_root(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.001")
    return root


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, con, odd_root, name):
    df = getattr(Q, name)(spark, odd_root)
    problem = diff(df, con, SQL[name])
    assert problem is None, problem
