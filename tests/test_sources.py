"""File-system helpers, job folders and lake states."""

import os

from streamledger.sources import fs
from streamledger.sources.lake import AVAILABLE, MISSING, checkpoint_started, has_committed_data, read_lake


def test_file_system_helpers(spark, scratch):
    folder = f"{scratch}/f"
    os.makedirs(folder)
    open(f"{folder}/data.parquet", "w").close()
    open(f"{folder}/_SUCCESS", "w").close()
    assert fs.exists(spark, folder) and fs.is_dir(spark, folder)
    assert not fs.is_dir(spark, f"{folder}/data.parquet")
    assert not fs.exists(spark, f"{scratch}/nothing")
    assert sorted(fs.list_names(spark, folder)) == ["_SUCCESS", "data.parquet"]
    assert fs.visible_names(spark, folder) == ["data.parquet"]
    assert fs.list_names(spark, f"{scratch}/nothing") == []
    assert fs.qualify(spark, folder).startswith("file:") and fs.qualify(spark, folder).endswith("/f")


def test_job_folders_live_under_the_checkpoint_root(spark):
    root = fs.checkpoint_root(spark)
    a, b = fs.job_dir(spark, "some_job"), fs.job_dir(spark, "some_job")
    assert a.startswith(f"{root}/streamledger/some_job/") and a != b


def test_lake_states(spark, scratch):
    assert read_lake(spark, f"{scratch}/none")[1] == MISSING
    os.makedirs(f"{scratch}/empty")
    df, state = read_lake(spark, f"{scratch}/empty")
    assert state == AVAILABLE and df.count() == 0
    assert not has_committed_data(spark, f"{scratch}/empty")
    os.makedirs(f"{scratch}/empty/_temporary")
    assert not has_committed_data(spark, f"{scratch}/empty")
    assert not checkpoint_started(spark, f"{scratch}/no_checkpoint")
