"""The command line runs a job by name and saves its result."""

import pyarrow.parquet as pq

from streamledger.__main__ import main


def test_run_job_and_save(spark, small, scratch):
    out = f"{scratch}/by_team"
    main(["run", "reconcile_by_team", small, "--out", out])
    table = pq.read_table(out)
    assert table.column_names == ["support_team", "confirmed", "stored", "diff", "status"]
    assert table.num_rows == 4


def test_publish_once_to_file_topic(spark, small, scratch):
    import os
    import shutil

    outbox = f"{scratch}/outbox"
    os.makedirs(outbox)
    shutil.copy(f"{small}/outbox_tickets.parquet", f"{outbox}/part-0.parquet")
    main(["publish", "--outbox", outbox, "--checkpoint", f"{scratch}/ck", "--log", f"{scratch}/log",
          "--topic-path", f"{scratch}/topic", "--once"])
    rows = pq.read_table(f"{small}/outbox_tickets.parquet").num_rows
    assert spark.read.parquet(f"{scratch}/topic").count() == rows
    assert spark.read.parquet(f"{scratch}/log").where("status = 'confirmed'").count() == rows
