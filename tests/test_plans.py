"""Physical plans: no Python in the hot path, filters and pruning reach the scan."""

import contextlib
import io
import os

import pytest

from panelkit import operators as op
from panelkit import spec
from panelkit.operators import dealing, ordering
from panelkit.plans import runs
from panelkit.plans.reference_tables import changed_editions
from panelkit.plans.session import recommended_conf
from tests.conftest import data_root
from tests.fixtures import labelled

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_RUNS = [
    name
    for name in dir(runs)
    if name.startswith("run_")
    and not any(w in name for w in ("sink", "publish", "inventory", "validate", "stream", "apply_release"))
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY_RUNS))
def test_no_python_operators(spark, name):
    df = getattr(runs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert not any(p in plan for p in PYTHON_OPERATORS), plan


def test_slice_pushes_level_filter_and_prunes_columns(spark):
    df = op.top_latest_first_row(op.indicator_slice(runs.labelled(spark, os.path.join(data_root(), "sf0.001"))))
    plan = _plan(df)
    assert "EqualTo(object_level," in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("comment" not in line for line in read)


@pytest.mark.parametrize("run", [runs.run_attach_primary_unit, runs.merged, runs.run_release_diff, runs.run_stratified_sample])
def test_small_tables_join_without_shuffling_the_facts(spark, run):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "100k")  # above the small tables, below the facts
    try:
        # Not run yet, so the plan shows what Spark chooses before it has seen any data.
        plan = _plan(run(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin LeftAnti" not in plan and "SortMergeJoin LeftSemi" not in plan and "SortMergeJoin LeftOuter" not in plan


def _reads_release_keys_alone(plan: str) -> bool:
    """Whether a scan of the release takes its load sequences only, as a join with all of them does."""
    return any("release_update.parquet" in scan and "ReadSchema: struct<row_seq:bigint>" in scan for scan in plan.split("\n\n"))


@pytest.mark.parametrize("run", [runs.merged, runs.run_release_comparison])
def test_merge_does_not_broadcast_the_load_sequences_of_a_release(spark, run):
    assert not _reads_release_keys_alone(_plan(run(spark, os.path.join(data_root(), "sf0.01"))))


def test_changed_editions_do_not_broadcast_the_load_sequences_of_a_release(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = _plan(changed_editions(runs.observations(spark, folder), runs.release_rows(spark, folder)))
    assert "LeftSemi" in plan and "BroadcastHashJoin LeftSemi" not in plan


@pytest.mark.parametrize("run", [runs.run_duplicate_key_groups, runs.run_edition_value_disagreements, runs.run_values_as_of_edition, runs.run_latest_edition_values, runs.run_balanced_panel, runs.run_implausible_values, runs.run_region_rank_history, runs.run_comparable_panel, runs.run_district_region_consistency])
def test_more_rows_are_grouped_by_more_tasks(spark, run, monkeypatch):
    folder = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(dealing, "TASK_ROWS", 1000)
    tasks = -(-runs.observations(spark, folder).count() // 1000)
    assert tasks > 1 and f", {tasks}), REPARTITION_BY_NUM" in _plan(run(spark, folder))


@pytest.mark.parametrize("run", [runs.merged, runs.run_release_quality_diff, runs.run_release_catalogue_diff])
def test_merge_leaves_the_facts_in_place_beside_a_large_release(spark, run, monkeypatch):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    monkeypatch.setattr(runs, "written", lambda df, name: df)  # so that the plan shows the merge
    spark.conf.set(key, "5k")  # above the editions and clashes, below the release's load sequences
    try:
        plan = _plan(run(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin LeftAnti" not in plan


def test_recommended_settings_scale_with_cores():
    small, big = recommended_conf(8), recommended_conf(8000, 100 * 10**12)
    assert int(big["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"])
    assert small["spark.sql.adaptive.enabled"] == "true"


def test_catalogue_never_sorts_the_facts(spark):
    df = op.indicator_catalogue(runs.observations(spark, os.path.join(data_root(), "sf0.001")))
    plan = _plan(df)
    tree = plan[: plan.index("(1)", plan.index("Scan parquet")) + 3]
    below = tree[tree.rindex("Exchange") :]  # from the scan up to the first shuffle
    assert "HashAggregate" in below and "Sort" not in below
    assert spec.ORDER_COL in plan


@pytest.mark.parametrize("looked_up", [10_000, 20, 0])
def test_ordering_rows_moves_hashes_of_repeated_texts(spark, monkeypatch, looked_up):
    monkeypatch.setattr(ordering, "LOOKED_UP", looked_up)
    monkeypatch.setattr(ordering, "TASK_ROWS", 10)
    # Made-up texts: repeated, empty and missing ones.
    rows = labelled(spark, [{"row_seq": 100 - i, "comment": (None, "", "x" * 30)[i % 3], "section": f"s{i % 2}", "source": None} for i in range(60)])
    ordered = ordering.in_load_order(rows)
    assert ordered.collect() == rows.orderBy("row_seq").collect() and ordered.schema.names == rows.schema.names
    moved = ordered._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert ("xxhash64(comment" in moved) == (looked_up > 30) and ("xxhash64(section" in moved) == (looked_up > 0)
