"""Run a DuckDB statement over the landing tables of one data folder."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["quote_ticks", "quote_pages", "portfolio_files", "sector_rows", "refined_objects"]


def run_duckdb(data_dir, statement):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(statement)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def compare(spark_rows, duck_rows, float_tol=1e-6):
    """Multiset comparison; floats equal within a relative tolerance."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not spark_rows:
        return
    cols = list(spark_rows[0].keys())
    assert set(cols) == set(duck_rows[0].keys()), (cols, list(duck_rows[0].keys()))
    key_cols = [c for c in cols if not isinstance(spark_rows[0][c], float)
                and not isinstance(duck_rows[0][c], float)]

    def key(r):
        return tuple((r[c] is None, str(_norm(r[c]))) for c in key_cols)

    a = sorted(spark_rows, key=lambda r: (key(r), tuple(str(_norm(r[c])) for c in cols)))
    b = sorted(duck_rows, key=lambda r: (key(r), tuple(str(_norm(r[c])) for c in cols)))
    bad = []
    for x, y in zip(a, b):
        for c in cols:
            u, v = x[c], y[c]
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    ok = u is None and v is None
                else:
                    ok = math.isclose(u, v, rel_tol=float_tol, abs_tol=float_tol)
            else:
                ok = _norm(u) == _norm(v)
            if not ok:
                bad.append((c, u, v, {k: x[k] for k in key_cols}))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
