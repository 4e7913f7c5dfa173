"""Data-quality checks of the published facts, their report and the pass/fail gate.

Each check yields one row (name, status, metric, detail) with status 'ok', 'warn'
or 'fail'.  The report computes six of the seven checks from one shared scan and
one aggregate row, and the duplicate-key check from one grouped aggregation; it
never runs a separate job per check.  A check whose columns are missing reports
'fail' with the reason, and the others still run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions import count_where, share

CHECK_ORDER = (
    "check_schema",
    "check_row_count",
    "check_value_status",
    "check_year_range",
    "check_sentinel_leakage",
    "check_duplicate_key",
    "check_nulls",
)
_STATUS_FAIL_NAME = "value_status values"
_STATUS_COVERAGE_NAME = "value_status coverage"


def _row(position: int, name, status, metric, detail) -> Column:
    def lit(x):
        return x if isinstance(x, Column) else F.lit(x)

    return F.struct(
        F.lit(position).cast("int").alias("position"),
        lit(name).cast("string").alias("name"),
        lit(status).cast("string").alias("status"),
        lit(metric).cast("double").alias("metric"),
        lit(detail).cast("string").alias("detail"),
    )


def _missing(cols, present) -> list[str]:
    return [c for c in cols if c not in present]


def _cannot_run(position: int, name: str, missing: list[str]) -> Column:
    return _row(position, name, "fail", None, "cannot run: missing column(s) " + ", ".join(missing))


def _schema_row(columns) -> Column:
    missing = _missing(spec.PUBLISHED_COLUMNS, columns)
    extra = [c for c in columns if c not in spec.PUBLISHED_COLUMNS]
    if missing:
        return _row(1, "Schema", "fail", len(missing), "missing: " + ", ".join(missing))
    if extra:
        return _row(1, "Schema", "warn", len(extra), "unexpected: " + ", ".join(extra))
    return _row(1, "Schema", "ok", 0, f"all {len(spec.PUBLISHED_COLUMNS)} columns present")


def _fmt_int(c: Column) -> Column:
    return F.format_number(c.cast("long"), 0)


def check_aggregates(columns) -> dict[str, Column]:
    """The aggregate columns checks 2-5 and 7 read, by name, for a table with these columns.

    Exposed so a job can compute them in the same aggregation as other metrics
    and pass the one-row result to `quality_report(..., stats=...)`.
    """
    cols = set(columns)
    null_columns = [c for c in spec.PUBLISHED_COLUMNS if c in cols and c != "indicator_value"]
    aggs = {"n": F.count(F.lit(1))}
    if spec.STATUS_COL in cols:
        s = F.col(spec.STATUS_COL)
        unknown = s.isNull() | ~s.isin(*spec.KNOWN_STATUSES)
        shown = F.coalesce(s, F.lit("<null>"))
        aggs["n_ok"] = count_where(s == F.lit(spec.STATUS_OK))
        aggs["n_unknown"] = count_where(unknown)
        aggs["unknown_lo"] = F.min(F.when(unknown, shown))
        aggs["unknown_hi"] = F.max(F.when(unknown, shown))
        if "indicator_value" in cols:
            leak = (s == F.lit(spec.STATUS_OK)) & F.col("indicator_value").isin(*spec.SENTINELS)
            aggs["n_leak"] = count_where(leak)
    if "year" in cols:
        aggs["year_min"] = F.min("year")
        aggs["year_max"] = F.max("year")
    for c in null_columns:
        aggs[f"null__{c}"] = F.count_if(F.col(c).isNull())
    return {name: col.alias(name) for name, col in aggs.items()}


def _null_detail(null_columns: list[str]) -> Column:
    parts = [
        F.when(F.col(f"null__{c}") > 0, F.concat(F.lit(c + ": "), _fmt_int(F.col(f"null__{c}"))))
        for c in null_columns
    ]
    return F.concat_ws(", ", *parts) if parts else F.lit("")


def quality_report(
    df: DataFrame,
    sample_mode: bool = False,
    min_rows: int = spec.MIN_FULL_ROWS,
    min_ok_share: float = spec.MIN_OK_SHARE,
    year_start_at_most: int = spec.YEAR_START_AT_MOST,
    year_end_at_least: int = spec.YEAR_END_AT_LEAST,
    checks=CHECK_ORDER,
    stats: DataFrame | None = None,
) -> DataFrame:
    """The seven checks, positions 1 to 7, in a fixed order.

    `checks` selects some of them (by the names in CHECK_ORDER); only the
    aggregates those need are computed.  `stats` is an already computed one-row
    table of `check_aggregates(df.columns)`, for jobs that share one scan.

    1 Schema: fail on a missing published column, else warn on extra columns.
    2 Row count: warn below `min_rows`; always ok in sample mode.
    3 value_status: fail on a null or unknown status, else warn when the ok share
      is below `min_ok_share`.
    4 Year range: warn when years start after `year_start_at_most` or end before
      `year_end_at_least`; an empty table fails.
    5 Sentinel leakage: fail when an 'ok' row holds a sentinel.
    6 Duplicate primary key: warn with the rows whose natural key repeats.
    7 Null values: warn with nulls in any published column but indicator_value.
    """
    cols = list(df.columns)
    present = set(cols)
    null_columns = [c for c in spec.PUBLISHED_COLUMNS if c in present and c != "indicator_value"]
    st = stats if stats is not None else df.agg(*check_aggregates(cols).values())
    n = F.col("n")

    # 2: row count.
    if sample_mode:
        row_count = _row(2, "Row count", "ok", n, F.concat(_fmt_int(n), F.lit(" rows (sample mode)")))
    else:
        row_count = _row(
            2,
            "Row count",
            F.when(n < F.lit(min_rows), "warn").otherwise("ok"),
            n,
            F.concat(_fmt_int(n), F.lit(f" rows (expected at least {min_rows:,})")),
        )

    # 3: value status.
    if spec.STATUS_COL not in present:
        status_row = _cannot_run(3, _STATUS_FAIL_NAME, [spec.STATUS_COL])
    else:
        ok_share = share(F.col("n_ok"), n)
        failing = F.col("n_unknown") > 0
        status_row = _row(
            3,
            F.when(failing, _STATUS_FAIL_NAME).otherwise(_STATUS_COVERAGE_NAME),
            F.when(failing, "fail").when(ok_share < F.lit(min_ok_share), "warn").otherwise("ok"),
            ok_share,
            F.when(
                failing,
                F.concat(
                    _fmt_int(F.col("n_unknown")),
                    F.lit(" rows with unknown status, from "),
                    F.col("unknown_lo"),
                    F.lit(" to "),
                    F.col("unknown_hi"),
                ),
            ).otherwise(
                F.concat(F.lit("ok share "), F.format_number(ok_share * F.lit(100.0), 1), F.lit("%"))
            ),
        )

    # 4: year range.
    if "year" not in present:
        year_row = _cannot_run(4, "Year range", ["year"])
    else:
        lo, hi = F.col("year_min"), F.col("year_max")
        year_row = _row(
            4,
            "Year range",
            F.when(n == 0, "fail")
            .when((lo > F.lit(year_start_at_most)) | (hi < F.lit(year_end_at_least)), "warn")
            .otherwise("ok"),
            None,
            F.when(n == 0, F.lit("cannot run: the table is empty")).otherwise(
                F.concat_ws("–", lo.cast("string"), hi.cast("string"))
            ),
        )

    # 5: sentinel leakage.
    leak_missing = _missing([spec.STATUS_COL, "indicator_value"], present)
    if leak_missing:
        leak_row = _cannot_run(5, "Sentinel leakage", leak_missing)
    else:
        leak = F.col("n_leak")
        leak_row = _row(
            5,
            "Sentinel leakage",
            F.when(leak > 0, "fail").otherwise("ok"),
            leak,
            F.concat(_fmt_int(leak), F.lit(" valid rows hold a sentinel")),
        )

    # 7: nulls.
    total_nulls = sum((F.col(f"null__{c}") for c in null_columns), F.lit(0).cast("long"))
    null_row = _row(
        7,
        "Null values",
        F.when(total_nulls > 0, "warn").otherwise("ok"),
        total_nulls,
        F.when(total_nulls > 0, _null_detail(null_columns)).otherwise(F.lit("no nulls")),
    )

    rows = {
        "check_schema": _schema_row(cols),
        "check_row_count": row_count,
        "check_value_status": status_row,
        "check_year_range": year_row,
        "check_sentinel_leakage": leak_row,
        "check_nulls": null_row,
    }
    wanted = [c for c in CHECK_ORDER if c in set(checks)]
    parts = []
    from_stats = [rows[c] for c in wanted if c in rows and c != "check_schema"]
    if from_stats:
        if "check_schema" in wanted:
            from_stats.insert(0, rows["check_schema"])
        parts.append(st.select(F.inline(F.array(*from_stats))))
    elif "check_schema" in wanted:
        parts.append(df.agg(F.count("*")).select(F.inline(F.array(rows["check_schema"]))))
    if "check_duplicate_key" in wanted:
        parts.append(_duplicate_key_check(df))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.orderBy("position") if len(wanted) > 1 else report


def _duplicate_key_check(df: DataFrame, key=spec.NATURAL_KEY) -> DataFrame:
    key_missing = _missing(key, set(df.columns))
    if key_missing:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.inline(F.array(_cannot_run(6, "Duplicate primary key", key_missing)))
        )
    dup = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("dup"),
            F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        )
    )
    d = F.col("dup")
    row = _row(
        6,
        "Duplicate primary key",
        F.when(d > 0, "warn").otherwise("ok"),
        d,
        F.concat(
            _fmt_int(d),
            F.lit(" rows share a natural key ("),
            F.coalesce(F.format_number(share(d, F.col("n")) * F.lit(100.0), 1), F.lit("0.0")),
            F.lit("% of all rows)"),
        ),
    )
    return dup.select(F.inline(F.array(row)))


def single_check(df: DataFrame, check: str, **params) -> DataFrame:
    """One check's row (name, status, metric, detail), computing only what it needs."""
    if check not in CHECK_ORDER:
        raise ValueError(f"unknown check {check!r}; use one of {CHECK_ORDER}")
    return quality_report(df, checks=(check,), **params).select("name", "status", "metric", "detail")


def quality_gate(report: DataFrame, fail_on_warn: bool = False, ignore_warn=()) -> DataFrame:
    """Pass or reject a quality report.

    n_warn counts warnings not named in `ignore_warn`, n_ignored those named; a
    failed check cannot be ignored.  The report is rejected on any fail, or in
    strict mode (`fail_on_warn`) on any warning that is not ignored.
    """
    ignored = F.col("name").isin(*ignore_warn) if ignore_warn else F.lit(False)
    status = F.col("status")
    gate = report.agg(
        F.count_if(status == "ok").alias("n_ok"),
        F.count_if((status == "warn") & ~ignored).alias("n_warn"),
        F.count_if((status == "warn") & ignored).alias("n_ignored"),
        F.count_if(status == "fail").alias("n_fail"),
    )
    passed = (F.col("n_fail") == 0) & (F.lit(not fail_on_warn) | (F.col("n_warn") == 0))
    return gate.withColumn("passed", passed)


# DuckDB statement of the verdict, used by the tests as an independent oracle.
def gate_sql(relation: str) -> str:
    """The verdict of the seven checks (default thresholds) over a labelled relation."""
    nulls = " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL)" for c in spec.PUBLISHED_COLUMNS if c != "indicator_value"
    )
    return f"""
, stats AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE value_status = 'ok') AS n_ok,
         count(*) FILTER (WHERE value_status IS NULL OR value_status NOT IN ('ok', 'no_data', 'hidden')) AS n_unknown,
         count(*) FILTER (WHERE value_status = 'ok' AND indicator_value IN (-99999999, -77777777)) AS n_leak,
         min(year) AS year_min, max(year) AS year_max,
         {nulls} AS n_nulls
  FROM {relation}
), dup AS (
  SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS n_dup
  FROM (SELECT count(*) AS c FROM {relation} GROUP BY indicator_code, subsection, object_oktmo, year)
), statuses AS (
  SELECT unnest([
    'ok',
    CASE WHEN n < 1900000 THEN 'warn' ELSE 'ok' END,
    CASE WHEN n_unknown > 0 THEN 'fail' WHEN n > 0 AND n_ok::DOUBLE / n < 0.8 THEN 'warn' ELSE 'ok' END,
    CASE WHEN n = 0 THEN 'fail' WHEN year_min > 2001 OR year_max < 2020 THEN 'warn' ELSE 'ok' END,
    CASE WHEN n_leak > 0 THEN 'fail' ELSE 'ok' END,
    CASE WHEN n_dup > 0 THEN 'warn' ELSE 'ok' END,
    CASE WHEN n_nulls > 0 THEN 'warn' ELSE 'ok' END
  ]) AS status
  FROM stats, dup
)
SELECT count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'warn') AS n_warn,
       0::BIGINT AS n_ignored,
       count(*) FILTER (WHERE status = 'fail') AS n_fail,
       count(*) FILTER (WHERE status = 'fail') = 0 AS passed
FROM statuses"""


QUALITY_GATE_SQL = spec.LABELLED_OBSERVATIONS_SQL + gate_sql("labelled")
