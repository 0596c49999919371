"""Result comparison helpers: DuckDB views over the stored tables and a row-set comparer."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["potency_log", "potency_nm", "structure_lookup", "candidates", "training_runs",
          "epoch_log", "validation_predictions", "fold_predictions"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the stored tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # DuckDB folds isnan() to false from Parquet column statistics, which do
    # not record NaN; turn that optimizer pass off so NaN rows are seen.
    con.execute("SET disabled_optimizers = 'statistics_propagation'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(_plain(x)) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _plain(x):
    if isinstance(x, np.ndarray):
        return x.tolist()
    if isinstance(x, np.generic):
        return x.item()
    return x


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(_plain(x)) for x in rec))
    return sorted(out, key=_sort_key)


def _sort_key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, duck_sql: str, tables_dir: str, columns: list[str] | None = None) -> int:
    """Compare a Spark result with DuckDB's answer to ``duck_sql`` as multisets of rounded rows."""
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    want = duck(tables_dir).execute(duck_sql).df()
    want.columns = [c for c in want.columns]
    assert list(cols) == [c for c in cols if c in want.columns], (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"first difference: spark {a} vs duckdb {b}"
    return len(g)
