"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("trade_lines", "feed_lines", "trade_rows", "trade_facts")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple((n[0], str(n[1:])) for n in (_norm(v) for v in row))


def _close(a, b) -> bool:
    """Equal, or numbers within a relative tolerance of 1e-9 (sums may be added in another order)."""
    na, nb = _norm(a), _norm(b)
    if (na[0] == "f" and nb[0] in ("f", "i")) or (nb[0] == "f" and na[0] in ("f", "i")):
        x, y = float(na[1]), float(nb[1])
        return x == y or abs(x - y) <= 1e-9 * max(abs(x), abs(y))
    return na == nb


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (floats compared with a relative tolerance)."""
    problems: list[str] = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
