"""Outputs of long-running streams stay quick to read: old batch folders are packed."""

from collections import Counter
from pathlib import Path

from frames import spark_rows
from streamledger.streaming.runner import Packer, read_complete, read_latest_per_key, versioned_writer, write_once


def _opened(df):
    return {Path(f).parent.name for f in df.inputFiles()}


def test_latest_values_come_from_few_folders(spark, scratch):
    write = versioned_writer(scratch, ["k"], pack_every=4)
    newest = {}
    for batch in range(11):
        update = [(batch % 3, batch * 10), (100 + batch, None)]
        newest |= dict(update)
        write(spark.createDataFrame(update, "k int, v int"), batch)
    write(spark.createDataFrame([(0, -1)], "k int, v int"), 7)  # a replayed batch adds nothing
    assert dict(read_latest_per_key(spark, scratch, ["k"], ["v"]).collect()) == newest
    assert _opened(read_complete(spark, scratch, "batch_id=")) == {"0-7", "batch_id=8", "batch_id=9", "batch_id=10"}


def _stored(scratch, prefix):
    """How often each numbered row is stored, in all folders that are left."""
    copies = Counter()
    for folder in [*Path(scratch).glob(f"{prefix}*"), *Path(scratch, "_packed").glob("*")]:
        number = folder.name.removeprefix(prefix)
        copies.update(range(int(number.split("-")[0]), int(number.split("-")[-1]) + 1))
    return copies


def test_reports_are_stored_a_bounded_number_of_times(spark, scratch):
    ticks, every = 130, 5
    packer = Packer(scratch, "tick=", every)
    for tick in range(ticks):
        packer.write(spark.range(tick, tick + 1).coalesce(1), tick)
        if tick in (4, 24, 57, 124, ticks - 1):
            reports = read_complete(spark, scratch, "tick=")
            assert spark_rows(reports, ["tick", "id"]) == [(t, t) for t in range(tick + 1)]
            assert len(_opened(reports)) <= 3 * every
    copies = _stored(scratch, "tick=")
    assert set(copies) == set(range(ticks)) and max(copies.values()) <= 4  # a folder and three levels
    assert sum(copies.values()) <= 2.5 * ticks


def test_a_merge_that_broke_off_loses_nothing(spark, scratch):
    write = lambda packer, tick: packer.write(spark.range(tick, tick + 1).coalesce(1), tick)
    packer = Packer(scratch, "tick=", 3)
    for tick in range(2):
        write(packer, tick)
    write_once(spark.range(2, 3).coalesce(1), f"{scratch}/tick=2")
    Path(scratch, "_packed", "0-2").mkdir(parents=True)  # the merge had begun
    rows = lambda: [r.id for r in read_complete(spark, scratch, "tick=").orderBy("tick").collect()]
    assert rows() == [0, 1, 2]
    packer = Packer(scratch, "tick=", 3)  # a new run is handed the same tick again
    for tick in range(2, 7):
        write(packer, tick)
    assert rows() == list(range(7)) and _opened(read_complete(spark, scratch, "tick=")) == {"0-2", "3-5", "tick=6"}
    assert Path(scratch, "tick=0").exists()  # folders of the earlier run are not removed


def test_packs_of_an_earlier_layout_are_read(spark, scratch):
    spark.range(4).selectExpr("id", "cast(id as int) as tick").write.parquet(f"{scratch}/_packed/3")
    packer = Packer(scratch, "tick=", 3)
    for tick in range(4, 9):
        packer.write(spark.range(tick, tick + 1).coalesce(1), tick)
    assert [r.id for r in read_complete(spark, scratch, "tick=").orderBy("tick").collect()] == list(range(9))
