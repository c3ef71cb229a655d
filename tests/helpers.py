"""Small helpers shared by the tests."""

import datetime as dt
import math


from quotelake.schemas import QUOTE_TICKS


def raw_ticks(spark, rows, source_file="collector-00/file-2026-03-09-10-01.csv",
              loaded_at=dt.datetime(2026, 3, 9, 10, 5)):
    """Raw snapshot rows from (date text, codigo, price) triples."""
    data = [(source_file, i, d, c, p, loaded_at) for i, (d, c, p) in enumerate(rows)]
    return spark.createDataFrame(data, QUOTE_TICKS)


def rows_by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual, expected, float_tol=1e-9):
    """Compare two lists of dicts as multisets, floats within a tolerance."""
    def key(r):
        return tuple((k, round(v, 6) if isinstance(v, float) else v)
                     for k, v in sorted(r.items()))
    a = sorted(actual, key=lambda r: repr(key(r)))
    e = sorted(expected, key=lambda r: repr(key(r)))
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for x, y in zip(a, e):
        assert x.keys() == y.keys(), (x.keys(), y.keys())
        for k in x:
            assert close(x[k], y[k], float_tol), (k, x, y)


def to_dicts(df):
    return [r.asDict() for r in df.collect()]


__all__ = ["raw_ticks", "rows_by_key", "close", "assert_same_rows", "to_dicts"]
