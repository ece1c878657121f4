"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

RAW_TABLES = (
    "order_header",
    "order_customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("d", v)
    if v is None:
        return ("", None)
    return ("s", v)


def _key(row):
    return tuple((k, "" if v is None else (repr(v) if k != "n" else f"{v:.6f}")) for k, v in row)


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, rel_tol: float = 1e-9) -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "n" and kb == "n":
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=1e-9), f"{ra} != {rb}"
            else:
                assert (ka, va) == (kb, vb), f"{ra} != {rb}"
