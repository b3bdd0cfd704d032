"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import tempfile

import duckdb

from firnline.sources.tables import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _eq(col: str) -> str:
    g, e = f'g."{col}"', f'e."{col}"'
    return f"({g} IS NOT DISTINCT FROM {e})"


def _close(col: str, numeric: bool, rel: float) -> str:
    g, e = f'g."{col}"', f'e."{col}"'
    if not numeric:
        return _eq(col)
    return (f"({g} IS NOT DISTINCT FROM {e} OR "
            f"abs(CAST({g} AS DOUBLE) - CAST({e} AS DOUBLE)) <= {rel} * greatest(1.0, abs(CAST({e} AS DOUBLE))))")


def mismatches(spark_df, sql: str, folder: str, key: list[str], rel: float = 1e-7,
               show: int = 5) -> dict:
    """Write the Spark result to Parquet, join it to the SQL result on ``key`` inside DuckDB,
    and report the row counts and every row that differs (nulls compare equal, numbers within
    a relative tolerance)."""
    out = tempfile.mkdtemp(prefix="firnline-cmp-")
    spark_df.write.mode("overwrite").parquet(out)
    con = duck(folder)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TABLE exp AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    exp_desc = con.execute("DESCRIBE exp").fetchall()
    exp_cols = [r[0] for r in exp_desc]
    numeric = {r[0]: any(t in r[1] for t in ("INT", "DOUBLE", "FLOAT", "DECIMAL")) for r in exp_desc}
    report = {"columns_got": got_cols, "columns_exp": exp_cols}
    if sorted(got_cols) != sorted(exp_cols):
        report["ok"] = False
        return report
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_exp = con.execute("SELECT count(*) FROM exp").fetchall()[0][0]
    on = " AND ".join(_eq(k) for k in key)
    same = " AND ".join(_close(c, numeric[c], rel) for c in exp_cols if c not in key)
    cond = f"NOT ({same})" if same else "FALSE"
    missing = con.execute(f"SELECT count(*) FROM exp e ANTI JOIN got g ON {on}").fetchall()[0][0]
    extra = con.execute(f"SELECT count(*) FROM got g ANTI JOIN exp e ON {on}").fetchall()[0][0]
    diff_q = f"FROM got g JOIN exp e ON {on} WHERE {cond}"
    n_diff = con.execute(f"SELECT count(*) {diff_q}").fetchall()[0][0]
    sample = con.execute(f"SELECT g.*, '|' AS sep, e.* {diff_q} LIMIT {show}").fetchall() if n_diff else []
    dup = con.execute(f"SELECT count(*) FROM (SELECT {', '.join(key)} FROM got GROUP BY ALL HAVING count(*) > 1)").fetchall()[0][0]
    report.update(n_got=n_got, n_exp=n_exp, missing=missing, extra=extra, differing=n_diff,
                  duplicate_keys=dup, sample=sample)
    report["ok"] = (n_got == n_exp and missing == 0 and extra == 0 and n_diff == 0 and dup == 0)
    return report
