"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

import datetime as dt
import decimal

import duckdb

TABLES = ("src_events", "dst_events", "event_changes", "client_scores", "sync_cursors")


def duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, con, sql):
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = canonical(expected.fetchall())
    assert df.columns == names, (df.columns, names)
    got = canonical(df.collect())
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
