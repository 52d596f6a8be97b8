"""Helpers that spell exact rounding in DuckDB SQL for the reports' reference SQL.

``round_ratio_sql(n, d, s)`` is ``round(n / d, s)`` half away from zero for
integer expressions ``n`` and ``d``, computed on 128-bit integers; NULL
when ``d`` is 0.
"""

from __future__ import annotations


def round_ratio_sql(n: str, d: str, s: int) -> str:
    scale = 10**s
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs(CAST({n} AS HUGEINT)) * {scale} + abs(CAST({d} AS HUGEINT))) // (2 * abs(CAST({d} AS HUGEINT)))) "
        f"AS DOUBLE) / {scale} END"
    )


def pct_sql(part: str, whole: str, s: int) -> str:
    return round_ratio_sql(f"100 * CAST({part} AS HUGEINT)", whole, s)


def mean_sql(sum_expr: str, count_expr: str, s: int) -> str:
    """Exact mean of a decimal(18,6) column from its sum and count."""
    return round_ratio_sql(f"CAST(({sum_expr}) * 1000000 AS HUGEINT)", f"CAST({count_expr} AS HUGEINT) * 1000000", s)
