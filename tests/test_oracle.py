"""Each report query equals its reference SQL, run by DuckDB on the same tables."""

import importlib

import pytest

from compare import assert_same
from fixture_tables import data_dir
from layerkit.plans import oracle

PLAN_MODULES = (
    "layerkit.plans.reports",
    "layerkit.plans.api_reports",
    "layerkit.plans.layers",
    "layerkit.plans.history_reports",
    "layerkit.plans.directory_reports",
    "layerkit.streaming.jobs",
)


def find(name):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(mod)
        except ImportError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracle.available())
def test_matches_reference_sql(spark, scale, name):
    tables = data_dir(scale)
    assert_same(find(name)(spark, tables), tables, oracle.sql_for(name))
