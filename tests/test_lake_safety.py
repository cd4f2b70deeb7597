"""A lake and its checkpoint stay together, readers see one state, and counting opens new files only."""

import os
import shutil

import pytest

from frames import spark_rows
from streamledger.sources import lake as lakes
from streamledger.sources.lake import compact_lake, count_lake, read_lake
from streamledger.sources.tables import read_table
from streamledger.sources.topic import stream_topic_files
from streamledger.streaming.ingest import start_ingest
from streamledger.streaming.lake_counts import LakeCounter
from streamledger.streaming.runner import DRAIN, await_drained


class Site:
    """A topic with its lake and checkpoint."""

    def __init__(self, spark, root, messages):
        self.spark, self.messages = spark, messages
        self.topic, self.lake, self.checkpoint = (f"{root}/{n}" for n in ("topic", "lake", "checkpoint"))

    def add(self, files=1):
        self.messages.repartition(files).write.mode("append").parquet(self.topic)

    def ingest(self, checkpoint=None):
        await_drained(start_ingest(stream_topic_files(self.spark, self.topic, 1), self.lake, checkpoint or self.checkpoint, trigger=DRAIN))

    def rows(self):
        return read_lake(self.spark, self.lake)[0].count()


@pytest.fixture()
def sites(spark, small, scratch):
    messages = read_table(spark, small, "ticket_messages").limit(25)
    found = [Site(spark, f"{scratch}/{name}", messages) for name in "ab"]
    for site, files in zip(found, (1, 4), strict=True):
        site.add(files)
        site.ingest()
    return found


def test_checkpoint_of_another_lake_is_refused(sites):
    a, b = sites
    for site, other in ((a, b), (b, a)):
        site.add()
        with pytest.raises(RuntimeError, match="belongs to another lake"):
            site.ingest(other.checkpoint)
        site.ingest()
        assert site.rows() == 50


def test_lakes_from_before_there_were_identities(sites):
    a, b = sites
    for site in sites:
        for folder in (site.lake, site.checkpoint):
            shutil.rmtree(f"{folder}/_ingestion")
        site.add()
    with pytest.raises(RuntimeError, match="not those stored"):
        b.ingest(a.checkpoint)
    for site in sites:
        site.ingest()
        assert site.rows() == 50
    with pytest.raises(RuntimeError, match="belongs to another lake"):
        b.ingest(a.checkpoint)


def test_a_first_start_that_broke_off_is_taken_up(spark, small, scratch):
    site = Site(spark, scratch, read_table(spark, small, "ticket_messages").limit(25))
    site.add()
    os.makedirs(f"{site.checkpoint}/_ingestion")
    open(f"{site.checkpoint}/_ingestion/abc", "w").close()
    site.ingest()
    assert site.rows() == 25 and "abc" in os.listdir(f"{site.lake}/_ingestion")


def test_compaction_that_ends_within_a_read(spark, sites, monkeypatch):
    site = sites[1]
    compact_lake(spark, site.lake)
    site.add(3)
    site.ingest()
    before, listed = spark_rows(read_lake(spark, site.lake)[0]), lakes.compactions

    def compacted_behind(session, path):
        found = listed(session, path)
        monkeypatch.setattr(lakes, "compactions", listed)
        assert compact_lake(session, path) == 3
        return found

    monkeypatch.setattr(lakes, "compactions", compacted_behind)
    assert spark_rows(read_lake(spark, site.lake)[0]) == before
    assert len(listed(spark, site.lake)) == 2 and spark_rows(read_lake(spark, site.lake)[0]) == before


def test_counting_opens_new_files_only(spark, sites, scratch):
    site, ledger = sites[1], f"{scratch}/counts"
    count = LakeCounter(ledger)
    assert count(spark, f"{scratch}/nowhere") == (0, "MISSING")
    assert count(spark, site.lake) == count(spark, site.lake) == count_lake(spark, site.lake) == (25, "AVAILABLE")

    # the bytes of a counted file are made unreadable with its size and time kept: it is not opened again
    old = next(f"{site.lake}/{n}" for n in sorted(os.listdir(site.lake)) if n.endswith(".parquet"))
    with open(old, "rb") as f:
        content = f.read()
    times = os.stat(old)
    put = lambda data: (open(old, "wb").write(data), os.utime(old, ns=(times.st_atime_ns, times.st_mtime_ns)))
    put(b"?" * len(content))
    site.add()
    site.ingest()
    assert count_lake(spark, site.lake) == (0, "UNREADABLE")
    assert count(spark, site.lake) == LakeCounter(ledger)(spark, site.lake) == (50, "AVAILABLE")

    put(content[:-9])  # another size: it is opened, fails, and counts again once mended
    assert count(spark, site.lake) == (0, "UNREADABLE")
    put(content)
    assert count(spark, site.lake) == (50, "AVAILABLE")
    compact_lake(spark, site.lake)
    assert count(spark, site.lake) == (50, "AVAILABLE")
