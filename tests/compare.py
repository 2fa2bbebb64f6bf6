"""Multiset comparison of a Spark result with rows from DuckDB."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (datetime, date)):
        return v
    return v


def normalize_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_con, sql, *, check_order_by=None):
    cur = duck_con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    a, b = normalize_rows(spark_rows), normalize_rows(duck_rows)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark={len(spark_rows)} duck={len(duck_rows)}\n"
            f"only in spark: {only_spark}\nonly in duck: {only_duck}"
        )
    if check_order_by:
        keys = [r[spark_df.columns.index(check_order_by)] for r in spark_rows]
        assert keys == sorted(keys), f"not ordered by {check_order_by}"
    return len(spark_rows)
