"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

import pytest

from tests.conftest import data_dir
from tests.reference import diff, duckdb_rows
from threatlake.plans import forecasting, geolocation, ingest, integrity, investigation, reporting, scoring
from threatlake.plans.sql import reference_sql

MODULES = (ingest, geolocation, reporting, forecasting, scoring, investigation, integrity)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


CASES = [name for name in sorted(reference_sql()) if job(name) is not None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    cols, expected = duckdb_rows(folder, reference_sql()[name])
    df = job(name)(spark, folder)
    assert df.columns == cols
    only_spark, only_sql = diff([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_every_reference_sql_has_a_job():
    missing = [n for n in reference_sql() if job(n) is None]
    assert missing == []
