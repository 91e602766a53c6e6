"""Every job that has a DuckDB statement must return exactly what DuckDB returns for it.

Checked at sf0.01 and on the small ``odd`` tables, which hold nulls, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from keelson.plans import archive, corpus, gateway, people, registry, scores
from oracle import assert_same

SHARED = {"WORDS_SQL", "CSV_PEOPLE_SQL", "JSON_PEOPLE_SQL", "REQUESTS_SQL"}


def _jobs() -> list[tuple[str, object, str]]:
    found = []
    for module in (corpus, scores, people, gateway, archive, registry):
        for name in dir(module):
            if not name.endswith("_SQL") or name.endswith("SPARK_SQL") or name in SHARED:
                continue
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(job):
                found.append((f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}", job, getattr(module, name)))
    return found


JOBS = _jobs()


def test_jobs_found() -> None:
    assert len(JOBS) >= 60


@pytest.mark.parametrize("label,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_duckdb_statement(spark, sf001, label, job, sql) -> None:
    assert_same(job(spark, sf001), sf001, sql)




@pytest.mark.parametrize("label,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_duckdb_statement_on_odd_tables(spark, odd, label, job, sql) -> None:
    assert_same(job(spark, odd), odd, sql)
