"""Tests for versioned output folders and intermediate scratch tables."""

import json
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from reelrank.storage import files, outputs
from reelrank.storage.outputs import Append, SetMetadata, OutputFolder, Replace, Upsert
from reelrank.storage.scratch import (
    iterate,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from tests.helpers import (
    assert_rows_equal,
    crash_at_commit,
    create_df,
    session_settings,
)

KEY_VALUE_SCHEMA = "key long, value long"


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def get_scanned_bytes(df) -> int:
    """Return the total size of the files scanned; ``inputFiles`` ignores partition pruning."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    leaves = plan.collectLeaves()
    size_metrics = [
        leaves.apply(i).metrics().get("filesSize") for i in range(leaves.size())
    ]
    return sum(metric.get().value() for metric in size_metrics if metric.isDefined())


def test_commit_is_atomic_and_preserves_previous_versions(spark, output_dir):
    old_df = create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA)
    new_df = create_df(spark, [(2, 2)], KEY_VALUE_SCHEMA)
    OutputFolder(spark, output_dir).commit(
        a=Replace(old_df), b=Replace(old_df), note=SetMetadata(1)
    )
    changes = {"a": Replace(new_df), "b": Append(new_df.select("value"))}
    with crash_at_commit():
        OutputFolder(spark, output_dir).commit(**changes, note=SetMetadata(2))
    assert OutputFolder(spark, output_dir).notes == {"note": 1}

    OutputFolder(spark, output_dir).commit(**changes)
    assert_rows_equal(OutputFolder(spark, output_dir).read("a"), [(2, 2)])
    assert_rows_equal(OutputFolder(spark, output_dir).read("b"), [(1, 1), (None, 2)])
    first_version = OutputFolder(spark, output_dir, version=1)
    assert_rows_equal(first_version.read("a"), [(1, 1)])
    superseded = OutputFolder(spark, output_dir).superseded_paths()
    assert [first_version.paths(name)[0] in superseded for name in "ab"] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("n_first_rows", "keeps_first_part"), [(1, False), (5_000, True)]
)
def test_upserts_are_compacted_without_data_loss(
    spark, output_dir, monkeypatch, n_first_rows, keeps_first_part
):
    monkeypatch.setattr(outputs, "PARTS_PER_FOLD", 3)
    output = OutputFolder(spark, output_dir)
    expected = {}
    for batch_id, keys in enumerate([range(n_first_rows), [0, -1], [-1, -2], [], [-2]]):
        expected |= dict.fromkeys(keys, batch_id)
        output.commit(
            t=Upsert(
                create_df(spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA),
                ["key"],
            )
        )
    assert len(output.paths("t")) <= 3
    assert ("/00000001-" in output.paths("t")[0]) == keeps_first_part
    assert_rows_equal(output.read("t"), expected.items())
    assert_rows_equal(
        output.read("t", create_df(spark, [(0,), (-2,)], "key long")), [(0, 1), (-2, 4)]
    )


def test_appends_are_compacted_without_data_loss(spark, output_dir, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_FOLD", 3)
    output = OutputFolder(spark, output_dir)
    for _ in range(4):
        output.commit(t=Append(create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA)))
    assert len(output.paths("t")) == 2
    assert_rows_equal(output.read("t"), [(1, 1)] * 4)


def test_key_lookup_scans_small_fraction_of_large_table(spark, output_dir, monkeypatch):
    monkeypatch.setattr(outputs, "BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(outputs, "PARTS_PER_FOLD", 3)
    output = OutputFolder(spark, output_dir)
    for batch_id, n_keys in enumerate([200_000, 10_000, 10_000, 3]):
        df = spark.range(n_keys).selectExpr("id AS key", f"{batch_id}L AS value")
        output.commit(
            t=Upsert(df, ["key"]) if batch_id else Replace(df, bucket_by="key")
        )

    output = OutputFolder(spark, output_dir)
    matched_df = output.read(
        "t", create_df(spark, [(2,), (77,), (150_000,), (-1,), (None,)], "key int")
    )
    assert_rows_equal(matched_df, [(2, 3), (77, 2), (150_000, 0)])
    assert get_scanned_bytes(matched_df) < get_scanned_bytes(output.read("t")) / 5
    assert_rows_equal(
        output.read("t").groupBy("value").count(), [(0, 190_000), (2, 9_997), (3, 3)]
    )
    assert output.read("t", create_df(spark, [], "key long")).isEmpty()


def test_spark_prunes_buckets_without_bucket_count_in_manifest(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(outputs, "BYTES_PER_BUCKET", 10_000)
    df = spark.range(20_000).selectExpr("id AS key", "id % 7 AS value")
    OutputFolder(spark, output_dir).commit(t=Replace(df, bucket_by="key"))

    output = OutputFolder(spark, output_dir)
    full_df = output.read("t")
    matched_df = output.read("t", create_df(spark, [(9,)], "key long"))
    assert_rows_equal(matched_df, [(9, 2)])
    assert set(matched_df.inputFiles()) == set(full_df.inputFiles())
    assert 0 < get_scanned_bytes(matched_df) < get_scanned_bytes(full_df) / 5
    assert "n_buckets" not in Path(output_dir, "_versions", "00000001.json").read_text()


def test_parts_with_bucket_count_in_manifest_remain_readable(spark, output_dir):
    df = spark.range(50).selectExpr("id AS key", "0L AS value")
    part = "t/00000001-a-buckets"
    bucketed_df = df.selectExpr("*", "pmod(xxhash64(key), 4) AS _bucket")
    bucketed_df.write.parquet(f"{output_dir}/{part}", partitionBy="_bucket")
    entry = {"schema": df.schema.jsonValue(), "parts": {part: 1}, "bucket_by": "key"}
    manifest = {"notes": {}, "tables": {"t": entry | {"n_buckets": {part: 4}}}}
    files.create_text(
        spark, f"{output_dir}/_versions/00000001.json", json.dumps(manifest)
    )

    output = OutputFolder(spark, output_dir)
    output.commit(t=Upsert(create_df(spark, [(3, 1)], KEY_VALUE_SCHEMA), ["key"]))
    assert_rows_equal(
        output.read("t", create_df(spark, [(3,), (4,)], "key long")), [(3, 1), (4, 0)]
    )
    assert output.read("t").count() == 50


def test_concurrent_commit_of_same_version_is_rejected(spark, output_dir):
    first_writer = OutputFolder(spark, output_dir)
    second_writer = OutputFolder(spark, output_dir)
    first_writer.commit(writer=SetMetadata(1))
    with pytest.raises(FileExistsError):
        second_writer.commit(writer=SetMetadata(2))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        converged_df = iterate(
            unscoped_df, lambda df: df.offset(1), lambda df: df.count() == 1
        )
        scope_dir = get_table_folder(converged_df).parent
        assert list(scope_dir.iterdir()) == [get_table_folder(converged_df)]
    assert not scope_dir.exists()
    assert get_table_folder(unscoped_df).is_relative_to(
        urlparse(get_scratch_root(spark)).path
    )
    assert unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
