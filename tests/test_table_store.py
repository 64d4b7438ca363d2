from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from docferry.sinks.table_store import (
    DELETED,
    MAX_FOLDERS,
    Change,
    ConcurrentModificationError,
    Layout,
    TableStore,
)
from tests.helpers import assert_rows_equal, frame, options, get_physical_plan

SCHEMA = "id int, value string, seq int"


def stage_rows(store: TableStore, *rows: tuple) -> list[str]:
    schema = Layout.of(f"{SCHEMA}, {DELETED} boolean").schema
    return [store.stage_local([dict(zip(schema.names, row)) for row in rows], schema)]


@pytest.fixture
def table(store):
    store.create({"t": Layout.of(SCHEMA, ["id"])})
    return store.table("t")


def test_reads_are_snapshot_isolated_and_exclude_uncommitted_rows(spark, store, table):
    snapshot_df = table.read()
    staged_path = store.stage(frame(spark, SCHEMA, [(1, "a", None)]))
    assert table.read().isEmpty()
    store.commit(Change("t", add=[staged_path]))
    assert snapshot_df.isEmpty()
    assert_rows_equal(TableStore(spark, store.path).table("t").read(), [(1, "a", None)])


def test_applies_latest_change_per_key_before_and_after_compaction(store, table):
    store.commit(
        Change("t", add=stage_rows(store, (1, "a"), (2, "b"), (3, "c"), (4, "d")))
    )
    store.commit(
        Change(
            "t", patch=stage_rows(store, (1, "x"), (2, "", 0, True), (3, "", 0, True))
        )
    )
    store.commit(Change("t", patch=stage_rows(store, (1, None), (5, "e"))))
    store.commit(Change("t", add=stage_rows(store, (2, "back"))))
    expected = [(1, None), (2, "back"), (4, "d"), (5, "e")]
    assert_rows_equal(table.read().drop("seq"), expected)
    table.compact()
    assert len(table.layout.paths) == 1
    assert_rows_equal(table.read().drop("seq"), expected)


def test_ignores_late_row_with_lower_sequence_number_after_compaction(store):
    store.create({"t": Layout.of(SCHEMA, ["id"], sequence="seq")})
    store.commit(
        Change("t", add=stage_rows(store, (1, "unsequenced"), (2, "unsequenced")))
    )
    store.commit(Change("t", patch=stage_rows(store, (1, "new", 9))))
    store.table("t").compact()
    store.commit(Change("t", patch=stage_rows(store, (1, "old", 3), (2, "old", 4))))
    assert_rows_equal(store.table("t").read(), [(1, "new", 9), (2, "old", 4)])


def test_concurrent_writers_preserve_all_commits_and_respect_patch_limit(
    spark, store, table
):
    def upsert(row_id: int) -> None:
        writer_store = TableStore(spark, store.path)
        writer_store.commit(Change("t", patch=stage_rows(writer_store, (row_id,))))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert, range(MAX_FOLDERS + 6)))
    assert len(table.layout.patches) <= MAX_FOLDERS
    assert_rows_equal(
        table.read().select("id"), [(row_id,) for row_id in range(MAX_FOLDERS + 6)]
    )


def test_many_small_commits_do_not_rewrite_large_base(spark, store, table):
    base = store.stage(
        spark.range(100, 30_000).selectExpr("int(id)", "md5(string(id)) AS value")
    )
    store.commit(Change("t", add=[base]))
    for i in range(MAX_FOLDERS + 1):
        store.commit(Change("t", add=stage_rows(store, (i, "added"))))
    store.commit(Change("t", patch=stage_rows(store, (100, "", 0, True))))
    for i in range(MAX_FOLDERS + 1):
        store.commit(Change("t", patch=stage_rows(store, (0, f"patch {i}"))))
    assert table.layout.paths[0] == base and len(table.layout.paths) == 5
    assert_rows_equal(
        table.read().filter("id <= 100").select("value"),
        [(f"patch {MAX_FOLDERS}",)] + [("added",)] * MAX_FOLDERS,
    )


def test_multi_table_commit_fails_atomically(store, table):
    valid_change = Change(
        "other", add=stage_rows(store, (1,)), create=Layout.of(SCHEMA)
    )
    with pytest.raises(ConcurrentModificationError):
        store.commit(valid_change, Change("t", drop=["a folder that is gone"]))
    assert list(store.layouts()) == ["t"]


def test_truncating_shallow_clone_preserves_source_data(spark, store, tmp_path):
    source_path = str(tmp_path / "original")
    frame(spark, SCHEMA, [(1, "a", 1)]).write.parquet(source_path)
    store.create({"t": Layout.of(SCHEMA, ["id"], copy_of=source_path)})
    assert store.table("t").read().count() == 1
    store.table("t").truncate()
    assert store.table("t").read().isEmpty()
    assert spark.read.parquet(source_path).count() == 1


def test_commit_order_takes_precedence_over_staging_order(store, table):
    delayed_patch = stage_rows(store, (1, "staged first, committed last"))
    store.commit(Change("t", patch=stage_rows(store, (1, "early"))))
    store.commit(Change("t", patch=stage_rows(store, (1, "quick"))))
    stale_compaction = Change(
        "t", patch=stage_rows(store, (1, "quick")), drop=table.layout.patches
    )
    for change in (Change("t", patch=delayed_patch), stale_compaction):
        store.commit(change)
        assert_rows_equal(
            table.read().select("value"), [("staged first, committed last",)]
        )


def test_commits_do_not_rewrite_base_regardless_of_patch_size(store, table):
    base = stage_rows(store, (0, "base"))
    store.commit(Change("t", add=base))
    for i in range(MAX_FOLDERS + 1):
        store.commit(Change("t", patch=stage_rows(store, (i + 1,))))
    assert table.layout.folders == base and table.read().count() == MAX_FOLDERS + 2


def test_read_scans_unsequenced_base_once(spark, store, tmp_path):
    base = str(tmp_path / "base")
    frame(spark, "id int, value string", [(1, "a"), (2, "b")]).write.parquet(base)
    layout = replace(
        Layout.of(SCHEMA, ["id"], sequence="seq", copy_of=base), unsequenced=[base]
    )
    store.commit(Change("t", patch=stage_rows(store, (1, "new", 9)), create=layout))
    with options(spark, {"spark.sql.maxMetadataStringLength": "900"}):
        assert get_physical_plan(store.table("t").read()).count(base) == 1
    assert_rows_equal(store.table("t").read(), [(1, "new", 9), (2, "b", None)])
