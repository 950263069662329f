"""Catalog reports compared with their reference SQL run by DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from catalogflow.operators import reports, sync
from catalogflow.plans import jobs

CASES = [
    ("store_catalog_stats", reports.STORE_CATALOG_STATS_SQL, ["source"]),
    ("category_counts", reports.CATEGORY_COUNTS_SQL, ["source", "item"]),
    ("embedding_health", reports.EMBEDDING_HEALTH_SQL, ["source"]),
    ("url_collisions", sync.URL_COLLISIONS_SQL, ["source", "product_url"]),
    ("target_id_scan", sync.TARGET_ID_SCAN_SQL, ["id"]),
]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 12)
    if isinstance(v, list):
        return [norm(x) for x in v]
    return v


@pytest.mark.parametrize("name,sql,key", CASES)
def test_report_matches_sql(spark, tables, name, sql, key):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("products", "stores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    want = {tuple(norm(r[cols.index(k)]) for k in key): {c: norm(v) for c, v in zip(cols, r)}
            for r in cur.fetchall()}
    df = getattr(jobs, name)(spark, tables)
    assert sorted(df.columns) == sorted(cols)
    got = {}
    for r in df.collect():
        d = {c: norm(v) for c, v in r.asDict(recursive=True).items()}
        got[tuple(d[k] for k in key)] = d
    assert got == want
