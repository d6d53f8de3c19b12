from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from platbook.schemas import DATE, TEXT, LONG, build_schema
from platbook.sources.filesystem import SharedPath
from platbook.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_path,
    scratch_scope,
)
from platbook.sources.table import MicroBatch, PartitionChange, Table
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = build_schema(id=LONG, day=DATE)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "odd [name] {here}"), SCHEMA, partition_by=["day"]
    )


def test_missing_table_is_empty_and_created_on_append(spark, table):
    assert table.is_empty() and table.read().collect() == []
    assert table.append(create_dataframe(spark, SCHEMA, [(1, MONDAY)])) == {"rows": 1}
    assert table.append(
        create_dataframe(spark, SCHEMA, [(2, MONDAY), (3, FRIDAY)]),
        odd=F.col("id") == 3,
    ) == {"rows": 2, "odd": 1}
    reopened = Table(spark, table.path, SCHEMA, partition_by=["day"])
    assert collect_sorted_rows(reopened.read()) == [
        (1, MONDAY),
        (2, MONDAY),
        (3, FRIDAY),
    ]


def test_replace_supports_self_overwrite_and_empty_input(spark, table):
    table.append(create_dataframe(spark, SCHEMA, [(1, MONDAY), (2, MONDAY)]))
    original_df = table.read()
    table.replace(original_df.where("id = 2"))
    assert collect_sorted_rows(table.read()) == [(2, MONDAY)]
    table.replace(original_df.where("id = 9"))
    assert table.read().collect() == [] and table.read().columns == SCHEMA.names
    assert original_df.count() == 2
    assert len(table.unused_folders()) == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(create_dataframe(spark, SCHEMA, [(1, MONDAY)]))
    failing_df = spark.range(0, 4, 1, 2).select(
        F.expr("1 div (id - 3)").alias("id"), F.lit(MONDAY).alias("day")
    )
    for write in (table.replace, table.append, table.replace_partitions):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, MONDAY)]


def test_replace_partitions_preserves_seed_and_other_partitions(spark, tmp_path):
    seed_dir = tmp_path / "seed"
    create_dataframe(
        spark, SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, TUESDAY), (4, FRIDAY)]
    ).write.parquet(str(seed_dir))
    seed_files = sorted(seed_dir.iterdir())
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, partition_by=["day"], seed=str(seed_dir)
    )

    changes = table.replace_partitions(
        create_dataframe(spark, SCHEMA, [(5, TUESDAY)]), also=[(FRIDAY,)]
    )
    assert changes == [
        PartitionChange((TUESDAY,), 2, 1),
        PartitionChange((FRIDAY,), 1, 0),
    ]
    table.replace_partitions(create_dataframe(spark, SCHEMA, [(6, TUESDAY)]))

    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (6, TUESDAY)]
    assert sorted(seed_dir.iterdir()) == seed_files
    assert {path.name for path in Path(table.path).glob("data/*/day=*")} == {
        f"day={TUESDAY}"
    }


def test_column_missing_from_seed_reads_as_null(spark, tmp_path):
    create_dataframe(spark, SCHEMA, [(1, MONDAY)]).write.parquet(str(tmp_path / "seed"))
    table = Table(
        spark,
        str(tmp_path / "table"),
        build_schema(SCHEMA, note=TEXT),
        seed=str(tmp_path / "seed"),
    )
    assert collect_sorted_rows(table.read()) == [(1, MONDAY, None)]


def test_micro_batch_append_is_idempotent(spark, table):
    for stream_id, batch_id in [("a", 0), ("a", 0), ("a", 1), ("b", 0)]:
        table.append(
            create_dataframe(spark, SCHEMA, [(batch_id, MONDAY)]),
            MicroBatch(stream_id, batch_id),
        )
    assert collect_sorted_rows(table.read(), "id") == [(0,), (0,), (1,)]


def test_version_cannot_be_committed_twice(spark, tmp_path):
    version_path = SharedPath(spark, str(tmp_path / "1.json"))
    version_path.create("first")
    with pytest.raises(FileExistsError):
        version_path.create("second")
    assert version_path.read_text() == "first"


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert materialized_df.inputFiles() and all(
        spark.conf.get(CHECKPOINT_DIR_KEY, "") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(SharedPath(spark, path).exists() for path in scoped_files)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
