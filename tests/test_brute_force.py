"""Queries without a SQL statement, checked against brute-force Python on sf0.01."""

import math
import os
import re

from pyspark.sql import functions as F

from panelkit import operators as op
from panelkit.__main__ import main as cli
from panelkit.plans import runs
from panelkit.sources.readers import read_search_requests, table_path
from tests.conftest import data_root

FIELDS = ("indicator_name", "section", "indicator_code", "primary_unit")


def _dir():
    return os.path.join(data_root(), "sf0.01")


def test_batch_search_matches_python_regex(spark):
    catalogue = op.indicator_catalogue(runs.observations(spark, _dir()))
    requests = read_search_requests(spark, table_path(_dir(), "search_requests"))
    cat_rows = catalogue.collect()
    expected = set()
    for req in requests.collect():
        field = req.field if req.field is not None else "indicator_name"
        if field not in FIELDS or req.query is None:
            continue
        try:
            pattern = re.compile(req.query, re.IGNORECASE)
        except re.error:
            continue
        for row in cat_rows:
            value = row[field]
            if value is not None and pattern.search(value):
                expected.add((req.request_id, row.indicator_code))
    got = [(r.request_id, r.indicator_code) for r in op.search_catalogue_batch(catalogue, requests).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_quantiles_are_within_rank_tolerance(spark):
    labelled = runs.labelled(spark, _dir())
    values = {}
    for r in labelled.where("value_status = 'ok' AND indicator_code IS NOT NULL").select(
        "indicator_code", "indicator_value"
    ).collect():
        if not math.isnan(r.indicator_value):
            values.setdefault(r.indicator_code, []).append(r.indicator_value)
    got = {r.indicator_code: r for r in op.approx_value_quantiles(labelled).collect()}
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[code]
        assert row.n_values == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks, (code, q)
            assert min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1e-9


def test_sketched_counts_are_close_to_exact(spark):
    labelled = runs.labelled(spark, _dir())
    exact = op.dataset_profile(labelled).collect()[0].asDict()
    approx = op.approx_dataset_profile(labelled).collect()[0].asDict()
    for k, v in exact.items():
        if k in ("total_indicators", "total_regions", "total_sections", "source_count"):
            assert (approx[k] == v) if v < 100 else (abs(approx[k] - v) <= 0.05 * v), k
        elif k == "valid_value_mean":
            assert math.isclose(approx[k], v, rel_tol=1e-9)
        else:
            assert approx[k] == v, k
    series = {
        r.section: r.n
        for r in labelled.where("section IS NOT NULL")
        .select("section", "indicator_code", "subsection", "object_name", "object_level", "object_oktmo", "object_okato")
        .distinct()
        .groupBy("section")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for r in op.approx_distinct_series(labelled).collect():
        n = series[r.section]
        assert (r.series == n) if n < 100 else (abs(r.series - n) <= 0.05 * n)


def test_command_line_publishes_and_validates(spark, scratch):
    obs = table_path(os.path.join(data_root(), "sf0.001"), "observations")
    out = os.path.join(scratch, "published")
    assert cli(["publish", "--input", obs, "--out", out, "--no-csv-gz"]) == 0
    assert not os.path.exists(os.path.join(out, "facts.csv.gz"))
    code = cli(["validate", "--input", os.path.join(out, "facts.parquet"), "--out", os.path.join(scratch, "r")])
    verdict = spark.read.parquet(os.path.join(scratch, "r", "checks.parquet"))
    failed = verdict.where("status = 'fail'").count()
    assert code == (1 if failed else 0)
    assert cli(["info", "--published", out]) == 0


def test_sample_laws_hold_on_the_tables(spark):
    for folder in ("odd", "sf0.01"):
        labelled = runs.labelled(spark, os.path.join(data_root(), folder))
        quotas = {(r.section, r.object_level): r.quota for r in op.stratum_quotas(labelled).collect()}
        sample = op.stratified_sample(labelled).collect()
        ids = [r.row_seq for r in sample]
        assert len(ids) == len(set(ids)) == min(1000, sum(quotas.values()))
        per = {}
        for r in sample:
            assert r.section is not None and r.object_level is not None
            per[(r.section, r.object_level)] = per.get((r.section, r.object_level), 0) + 1
        assert all(per[k] <= quotas[k] for k in per)
        again = op.stratified_sample(labelled.repartition(5, "year")).collect()
        assert sorted(ids) == sorted(r.row_seq for r in again)
        originals = {r.row_seq: r for r in labelled.collect()}
        assert all(tuple(originals[r.row_seq]) == tuple(r) for r in sample if r.indicator_value == r.indicator_value)
