"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["search_log", "test_log", "public_log", "model_scores", "ranker_trees"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def _sort(pdf: pd.DataFrame) -> pd.DataFrame:
    def key(v):
        if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        return (1, v)

    rows = [tuple(r) for r in pdf.itertuples(index=False, name=None)]
    rows.sort(key=lambda r: tuple(key(v) for v in r))
    return pd.DataFrame(rows, columns=pdf.columns)


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(folder).execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got, want = _sort(got), _sort(want)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c], want[c])):
            a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA
            b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
            if a_missing or b_missing:
                assert a_missing and b_missing, (c, i, a, b)
            elif isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)
