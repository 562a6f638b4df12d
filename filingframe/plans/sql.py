"""Reference SQL fragments shared by the checks of the panel reports.

The checks run the same question in DuckDB over the raw tables; these fragments express the
clean panel there, independently of the Spark code.
"""

from __future__ import annotations


def clean_panel_cte(columns: list[str]) -> str:
    """A ``panel`` CTE with the last non-null value of each column per (ein, tax_year)."""
    picks = ",\n    ".join(
        f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in columns)
    return f"""WITH src AS (
  SELECT * REPLACE (coalesce(mission, '') AS mission),
         index_year::BIGINT * 4294967296 + index_pos AS ord
  FROM filings
  WHERE ein <> '0' AND ein IS NOT NULL AND tax_year IS NOT NULL
), panel AS (
  SELECT ein, tax_year,
    {picks}
  FROM src GROUP BY ein, tax_year
)"""


def histogram_sql(values_sql: str, first: float, step: float, n_bins: int, extra_cte: str = "") -> str:
    """Counts of ``values_sql`` (a query with one column ``v``) over fixed edges."""
    return f"""{extra_cte}
, edges AS (
  SELECT k AS bin, {first!r}::DOUBLE + {step!r}::DOUBLE * k AS lo,
         {first!r}::DOUBLE + {step!r}::DOUBLE * (k + 1) AS hi
  FROM range(0, {n_bins}) t(k)
), vals AS ({values_sql})
SELECT e.bin::INTEGER AS bin, e.lo, e.hi,
       (SELECT count(*) FROM vals WHERE v >= e.lo AND (v < e.hi OR (e.bin = {n_bins - 1} AND v <= e.hi)))::BIGINT AS count
FROM edges e ORDER BY bin"""
