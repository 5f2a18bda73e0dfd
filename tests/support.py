"""Helpers for comparing a report with the SQL statement of its result."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from tallyweave.sources.tables import SCHEMAS, table_path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
        cursor = con.execute(sql)
        columns = [d[0] for d in cursor.description]
        return columns, cursor.fetchall()
    finally:
        con.close()


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.astimezone()
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, Decimal):
        return int(value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Whether the DataFrame equals the statement's result as a multiset of rows, and a note."""
    columns, expected = duckdb_rows(data_dir, sql)
    if list(df.columns) != columns:
        return False, f"columns {df.columns} != {columns}"
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected)
    if got == want:
        return True, f"{sum(want.values())} rows"
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"got {sum(got.values())} want {sum(want.values())}; extra {extra}; missing {missing}"
