"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

import decimal
import math

TABLES = ["trades", "trade_messages", "stock_metrics", "offset_commits"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if math.isinf(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_equal(df, con, sql):
    got = sorted([tuple(norm(x) for x in r) for r in df.collect()], key=_key)
    res = con.execute(sql)
    exp = sorted([tuple(norm(x) for x in r) for r in res.fetchall()], key=_key)
    cols = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(exp)
    assert got == exp
