"""Compare a Spark result with rows from reference SQL, order-insensitively."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return normalize([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return normalize([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(df, con, sql, columns=None, close=1e-6):
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=close, abs_tol=close), (c, g, w)
            else:
                assert a == b, (c, g, w)
