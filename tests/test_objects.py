"""Copying landed files: nothing is lost or deleted, retries are safe, every object gets one status.

All files are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from logtide.plans.objects import relocate_objects


def write(root, files):
    for key, content in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


def read(root, key):
    path = os.path.join(root, key)
    return open(path, "rb").read() if os.path.exists(path) else None


def relocate(spark, work, plan, run):
    rows = [("b", k, t, dt.datetime(2024, 1, 1, h)) for k, t, h in plan]
    table = spark.createDataFrame(rows, "bucket string, key string, target_key string, received_at timestamp")
    done = relocate_objects(spark, table, f"{work}/landing", f"{work}/lake", f"{work}/status-{run}")
    return {r.key: (r.status, r.target_key) for r in done.collect()}, done.count()


def test_sources_and_different_targets_stay(spark, work_dir):
    write(f"{work_dir}/landing", {"a": b"NEWDATA", "b": b"same", "c": b"fresh"})
    write(f"{work_dir}/lake", {"x/a": b"OLDDATA", "x/b": b"same"})
    plan = [("a", "x/a", 1), ("b", "x/b", 1), ("c", "x/c", 1), ("d", "x/d", 1)]
    statuses, _ = relocate(spark, work_dir, plan, 1)
    assert {k: s for k, (s, _) in statuses.items()} == {"a": "collision", "b": "already_copied", "c": "copied", "d": "missing"}
    assert read(f"{work_dir}/landing", "a") == b"NEWDATA" and read(f"{work_dir}/lake", "x/a") == b"OLDDATA"
    assert read(f"{work_dir}/landing", "c") == b"fresh" and read(f"{work_dir}/lake", "x/c") == b"fresh"
    again, _ = relocate(spark, work_dir, plan, 2)
    assert again["c"][0] == "already_copied" and again["a"][0] == "collision"
    assert not [f for f in os.listdir(f"{work_dir}/lake/x") if f.endswith(".copying")]


def test_an_object_announced_twice_gets_the_status_of_the_first_notice(spark, work_dir):
    write(f"{work_dir}/landing", {"odd": b"1"})
    statuses, rows = relocate(spark, work_dir, [("odd", "unrecognized/02_odd", 2), ("odd", "unrecognized/01_odd", 1)], 1)
    assert rows == 1 and statuses == {"odd": ("copied", "unrecognized/01_odd")}
