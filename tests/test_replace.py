"""Tables that are replaced as a whole at a fixed path."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from civicflow.plans import snapshots as P
from civicflow.sources import replace as R
from civicflow.sources import store as ST
from conftest import assert_same, duck


def test_the_published_path_holds_the_latest_snapshot_only(spark, odd_root, scratch_dir):
    path = f"{scratch_dir}/published"
    spark.range(5).withColumnRenamed("id", "old_column").write.parquet(path)
    for _ in range(2):
        P.publish_accident_table(spark, odd_root, path)
        assert_same(spark.read.parquet(path), duck(odd_root, P.PUBLISH_ACCIDENT_TABLE_SQL))


def test_of_two_loads_at_once_one_stays(spark, scratch_dir):
    store = f"{scratch_dir}/store"

    def load(n: int) -> None:
        ST.write_snapshot(spark, spark.range(n, n + 3), store, "t", "2021-09-18")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(load, range(0, 80, 10)))
    found = sorted(r.id for r in ST.read_table(spark, store, "t").collect())
    assert len(found) == 3 and found[0] % 10 == 0 and found[2] == found[0] + 2


def test_a_stopped_write_leaves_the_table(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    R.replace_table(spark.range(4), path)
    monkeypatch.setattr(R, "put_in_place", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        R.replace_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 4


def test_a_state_table_knows_what_it_merged(spark, scratch_dir):
    assert ST.read_state(spark, scratch_dir, "state") == (None, set())
    ST.replace_state(spark.range(2), scratch_dir, "state", ["2021-01-02", "2021-01-01"])
    table, merged = ST.read_state(spark, scratch_dir, "state")
    assert table.count() == 2 and merged == {"2021-01-01", "2021-01-02"}
    ST.replace_state(table.union(table), scratch_dir, "state", merged | {"2021-01-03"})
    table, merged = ST.read_state(spark, scratch_dir, "state")
    assert table.count() == 4 and len(merged) == 3
