"""Tests for table folders, CSV reads, scratch space and SQL views."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from nichescout.concurrency import run_concurrently
from nichescout.sources import files
from nichescout.sources.csv_files import read_csv
from nichescout.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from nichescout.sources.sql import run_sql_query
from nichescout.sources.tables import TableFolder
from tests.helpers import collect_sorted_rows, table, write_folder


def tags(spark, *tag_names):
    return table(spark, "game_tags", [(1, name) for name in tag_names])


def names(df):
    return [tag for _, tag in collect_sorted_rows(df)]


def test_target_initializes_from_seed_without_modifying_it(spark, tmp_path):
    seed = write_folder(tmp_path / "seed", game_tags=[(1, "given")])
    tables = TableFolder(spark, str(tmp_path / "with space"), seed)
    assert not tables.has("game_tags") and names(tables.read("game_tags")) == ["given"]

    assert [
        tables.append("game_tags", tags(spark, *batch)) for batch in ("a", "", "bc")
    ] == [1, 0, 2]
    assert names(TableFolder(spark, tables.root).read("game_tags")) == [
        "a",
        "b",
        "c",
        "given",
    ]
    assert names(TableFolder(spark, seed).read("game_tags")) == ["given"]


def test_reads_are_isolated_from_failed_and_subsequent_writes(spark, tmp_path):
    tables = TableFolder(spark, write_folder(tmp_path, game_tags=[(1, "given")]))
    snapshot_df = tables.read("game_tags")
    with pytest.raises(Exception, match="executor lost"):
        tables.replace(
            "game_tags", snapshot_df.filter(F.isnull(F.raise_error("executor lost")))
        )
    assert names(tables.read("game_tags")) == ["given"]

    tables.replace("game_tags", snapshot_df.withColumn("tag", F.upper("tag")))
    assert (names(snapshot_df), names(tables.read("game_tags"))) == (
        ["given"],
        ["GIVEN"],
    )


def test_read_ignores_versions_without_success_marker(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    tables.replace("game_tags", tags(spark, "whole"))
    tables.append("game_tags", tags(spark, "cut off"))
    (max((tmp_path / "game_tags").iterdir()) / "_SUCCESS").unlink()
    tables.append("game_tags", tags(spark, "again"))
    assert names(tables.read("game_tags")) == ["again", "whole"]


def test_only_fully_overwritten_versions_are_superseded(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    for write in (tables.replace, tables.append, tables.replace, tables.append):
        write("whole", tags(spark, "a"))
    for days in ("ab", "c", "bc"):
        tables.replace_days("daily", tags(spark, *days), F.col("tag"))

    def get_superseded_versions(table_name):
        return [
            int(Path(path).name.split("-")[0]) for path in tables.superseded(table_name)
        ]

    assert (get_superseded_versions("whole"), get_superseded_versions("daily")) == (
        [1, 2],
        [2],
    )


def test_read_csv_with_string_inferred_and_explicit_schemas(spark, tmp_path):
    (tmp_path / "prices.csv").write_text('id,price,note\n1,2.0,"a\nb"\n2,,x\n')
    path = str(tmp_path / "prices")
    assert collect_sorted_rows(read_csv(spark, path)) == [
        ("1", "2.0", "a\nb"),
        ("2", None, "x"),
    ]
    assert collect_sorted_rows(read_csv(spark, path, infer=True)) == [
        (1, 2.0, "a\nb"),
        (2, None, "x"),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, path, {"price": "double", "id": "double", "note": "string"}
        ).collect()


def test_missing_table_raises_unless_using_read_or_empty(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="games"):
        tables.read("games")
    assert tables.read_or_empty("game_tags").dtypes == [
        ("app_id", "bigint"),
        ("tag", "string"),
    ]


def stub_session(spark, master, checkpoint_dir):
    """Return a stub of the test session with the given master and checkpoint directory."""
    context = SimpleNamespace(
        master=master, applicationId=master, getCheckpointDir=lambda: None
    )
    context.getLocalProperty = {}.get
    conf = {CHECKPOINT_SETTING: checkpoint_dir}
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_path_requires_checkpoint_dir_outside_local_mode(spark, tmp_path):
    assert scratch_path(stub_session(spark, "yarn", str(tmp_path)), "x").startswith(
        str(tmp_path)
    )
    assert scratch_path(stub_session(spark, "local[2]", None), "x").startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(stub_session(spark, "yarn", None), "x")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    exists = [
        bool(files.matching(spark, path))
        for path in (unscoped_path, *scoped_paths, write_scratch_file())
    ]
    assert exists == [True, False, False, True]


def test_sql_query_resolves_only_tables_in_given_folder(spark, tmp_path):
    folder = write_folder(tmp_path / "full", game_tags=[(1, "a"), (2, "b")])
    statement = "SELECT app_id FROM game_tags WHERE tag = :tag"
    assert collect_sorted_rows(
        run_sql_query(spark, folder, statement, {"tag": "b"})
    ) == [(2,)]
    with pytest.raises(AnalysisException, match="game_tags"):
        run_sql_query(spark, str(tmp_path / "nothing"), statement, {"tag": "b"})
