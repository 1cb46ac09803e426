from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from ledgerloom.sources.warehouse import Route, Warehouse
from tests.support import column, make_df, rows, stopped_before_publishing

SCHEMA = "id int, note string"


def test_interrupted_run_leaves_warehouse_unchanged(warehouse):
    with warehouse.run() as run:
        run.replace("a", make_df(SCHEMA, (1, "old")))
        run.counters["runs"] = 1
    with stopped_before_publishing(), warehouse.run() as run:
        run.replace("a", make_df(SCHEMA, (1, "new")))
        run.append("b", make_df(SCHEMA, (2, "new")))
        run.counters["runs"] = 2
    assert warehouse.table_names() == ["a"]
    assert rows(warehouse.read("a")) == [(1, "old")]
    assert warehouse.counters() == {"runs": 1}


def test_failed_write_aborts_entire_run(spark, warehouse):
    with pytest.raises(Exception, match="broken"), warehouse.run() as run:
        run.replace("good", spark.range(3))
        run.replace(
            "bad", spark.range(3).selectExpr("string(raise_error('broken')) AS x")
        )
    assert warehouse.table_names() == []


def test_first_committer_wins_for_concurrent_runs(warehouse):
    with pytest.raises(FileExistsError), warehouse.run() as slow_run:
        slow_run.append("a", make_df(SCHEMA, (1, "slow")))
        with warehouse.run() as fast_run:
            fast_run.append("a", make_df(SCHEMA, (2, "fast")))
    assert rows(warehouse.read("a")) == [(2, "fast")]


def test_upsert_rewrites_only_affected_files(warehouse):
    with warehouse.run() as run:
        run.append("a", make_df(SCHEMA, (1, "untouched")).coalesce(1))
        unaffected_files = set(run.read("a").inputFiles())
        run.append(
            "a", make_df(SCHEMA, (2, "old"), (3, "kept"), (None, "old")).coalesce(1)
        )
    before_df = warehouse.read("a")
    with warehouse.run() as run:
        run.upsert("a", make_df(SCHEMA, (2, "new"), (4, "new"), (None, "new")), ["id"])
        run.delete("a", make_df("id int", (4,), (5,)))
    after_df = warehouse.read("a")
    assert rows(after_df) == [(None, "new"), (1, "untouched"), (2, "new"), (3, "kept")]
    assert set(before_df.inputFiles()) & set(after_df.inputFiles()) == unaffected_files
    assert (2, "old") in rows(before_df)


def test_large_table_lookup_pushes_down_key_range_filter(spark, warehouse):
    num_files = 2 * spark.sparkContext.defaultParallelism + 1
    target_df = spark.range(0, 1000, 1, num_files).selectExpr(
        "nullif(int(id), 999) AS id", "'old' AS note"
    )
    updates_df = make_df(SCHEMA, (10, "new"), (20, "new"), (None, "new"))
    with warehouse.run() as run:
        run.replace("a", target_df)
        matched_df = run.read_matching("a", updates_df.select("id"))
        run.upsert("a", updates_df, ["id"])
    assert column(matched_df, "id") == [None, 10, 20]
    assert (
        "LessThanOrEqual(id,20)"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(warehouse.read("a").groupBy("note").count()) == [
        ("new", 3),
        ("old", 997),
    ]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(warehouse):
    with warehouse.run() as run:
        run.replace("tidy", make_df(SCHEMA, (0, "x")))
        for i in range(3):
            run.append("scattered", make_df(SCHEMA, (i, "x")))
    old_locations = warehouse.locations("scattered")
    assert warehouse.unused_folders() == []

    assert warehouse.compact(most_parts=2) == ["scattered"]
    assert len(warehouse.locations("scattered")) == 1
    assert column(warehouse.read("scattered"), "id") == [0, 1, 2]
    assert warehouse.unused_folders() == sorted(old_locations)
    assert all(Path(location).exists() for location in old_locations)


def test_manifest_size_stays_bounded_after_many_small_appends(spark, warehouse):
    for i in range(50):
        with warehouse.run() as run:
            run.append("log", spark.range(i, i + 1, numPartitions=1))
        assert len(warehouse.locations("log")) <= 17
    manifests = Path(warehouse.root).glob("_manifests/*.json")
    assert max(path.stat().st_size for path in manifests) < 2000
    assert column(Warehouse(spark, warehouse.root).read("log"), "id") == list(range(50))


def test_overlapping_routes_share_files(warehouse):
    routes = {
        "all": Route(lit(True), ["id"]),
        "odd": Route(col("id") % 2 == 1, ["note"]),
    }
    with warehouse.run() as run:
        source_df = make_df(SCHEMA, (1, "a"), (2, "b"), (None, "c"))
        run.route(source_df, routes, append=True, overlap="share")
        run.delete("all", make_df("id int", (1,)))
    assert rows(warehouse.read("all")) == [(None,), (2,)]
    assert rows(warehouse.read("odd")) == [("a",)]


def test_routing_supports_per_table_schemas_and_empty_tables(warehouse):
    routes = {
        "small": Route(col("id") < 3, ["id"]),
        "large": Route(col("id") < 100, ["id", "note"]),
        "none": Route(col("id") < 0, ["note"]),
    }
    source_df = make_df(SCHEMA, (1, "a"), (2, "b"), (7, "c"), (100, "dropped"))
    for _ in range(2):
        with warehouse.run() as run:
            run.route(source_df, routes, append=True)
            run.delete("small", make_df("id int", (2,)))
    assert rows(warehouse.read("small")) == [(1,), (1,)]
    assert rows(warehouse.read("large")) == [(7, "c"), (7, "c")]
    assert column(warehouse.read("none"), "note") == []


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="Cannot add rows"), warehouse.run() as run:
        run.append("a", make_df(SCHEMA, (1, "a")))
        run.append("a", spark.range(1))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
        assert scoped_file.is_relative_to(
            get_checkpoint_folder(spark).removeprefix("file:")
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_overlap_copy_mode_writes_each_table_to_separate_folder(warehouse):
    source_df = warehouse.spark.range(3).withColumn("twice", col("id") * 2)
    routes = {"all": Route(lit(True), ["id"]), "large": Route(col("id") > 0, ["twice"])}
    with warehouse.run() as run:
        run.route(source_df, routes, append=False, overlap="copy")
    assert rows(warehouse.read("all")) == [(0,), (1,), (2,)]
    assert rows(warehouse.read("large")) == [(2,), (4,)]
    assert len({*warehouse.locations("all"), *warehouse.locations("large")}) == 2
    assert len(warehouse.locations("all")) == 1
