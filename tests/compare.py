"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same logs."""

import duckdb
import pandas as pd

LOGS = ("product_viewed", "adds_to_cart", "adds_to_wishlist", "wishlist_to_cart", "order_completed")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in LOGS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            v = df[c].dropna()
            if len(v) and (v == v.round()).all() and v.abs().max() < 2**53:
                df[c] = df[c].astype("Int64")
            else:
                df[c] = df[c].round(6)
        elif str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_localize(None)
    df = df.astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = _norm(got), _norm(want)
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} rows differ, e.g. {a[diff].head(2).to_dict('records')} vs {b[diff].head(2).to_dict('records')}"
