"""Jobs whose result SQL can state, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from reelsift.plans import table_jobs
from reelsift.sql_oracles import ORACLE_SQL

TABLES = ["search_requests", "review_store", "result_messages", "review_messages",
          "scrape_lines", "encoder_models"]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = getattr(table_jobs, name)(spark, data_dir).collect()
    assert _sorted(got) == _sorted(want)
