"""Writing jobs: restarts and reruns change nothing; CSV intake round-trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.helpers import rows_of
from wardwatch.operators import validation as V
from wardwatch.sources.feed import read_intake_csv, write_intake_csv
from wardwatch.sources.tables import Tables


def test_intake_csv_round_trip(spark, small):
    feed = Tables(spark, small).complaint_feed
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "intake")
    write_intake_csv(feed, folder)
    back = read_intake_csv(spark, folder, multi_line=True)
    assert back.count() == feed.count()
    strip = lambda df: rows_of(V.feed_dispositions(df).select("complaint_id", "disposition", "failed_rules"))
    assert strip(back) == strip(feed)


def test_intake_rows_are_numbered_by_file_and_position(spark):
    folder = tempfile.mkdtemp(prefix="order-test-")
    header = "complaint_id,created_at,category,latitude,longitude,ward,description,severity,status,department,resolved_at,is_synthetic\n"
    for name, ids in (("a.csv", range(3)), ("b.csv", range(3, 3000))):
        with open(os.path.join(folder, name), "w") as f:
            f.write(header + "".join(f"{i},,,,,,,,,,,\n" for i in ids))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_intake_csv(spark, folder).select("ingest_seq", "complaint_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in rows) == [(i, i) for i in range(3000)]
