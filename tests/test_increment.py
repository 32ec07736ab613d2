"""A stored lakehouse that is updated ends like one that is built at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock.jobs.increment import GOLD, LANDED, StoredLakehouse, landed_between, medallion_increment
from paddock.jobs.star import Lakehouse
from paddock.streaming.keyed import KeyedTable
from paddock.tables import load
from tests.compare import bag

CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def assert_same(df, expected):
    assert bag(df.select(*expected.columns).collect()) == bag(expected.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_updated_tables_equal_a_full_build(spark, tmp_path, name):
    folder = f"{os.environ['TEST_DATA_DIR']}/{name}"
    stored = StoredLakehouse(spark, str(tmp_path))
    first = stored.update(landed_between(spark, folder, None, CUTOFF))
    second = stored.update(landed_between(spark, folder, CUTOFF, None))
    whole = Lakehouse(spark, folder).gold_tables()
    early = Lakehouse(spark, None, tables=landed_between(spark, folder, None, CUTOFF)).gold_tables()
    for table in GOLD:
        assert_same(stored.tables[table].read(first), early[table])
        assert_same(stored.tables[table].read(second), whole[table])
    third = stored.update({table: load(spark, folder, table).limit(0) for table in LANDED})
    for row in stored.changes(second, third).collect():
        assert (row.inserted, row.updated, row.deleted) == (0, 0, 0) and row.unchanged == whole[row.table_name].count()


def test_reported_changes_equal_comparing_both_states(spark, sf0001):
    early = Lakehouse(spark, None, tables=landed_between(spark, sf0001, None, CUTOFF)).gold_tables()
    late = Lakehouse(spark, sf0001).gold_tables()
    for row in medallion_increment(spark, sf0001).collect():
        key = GOLD[row.table_name][1]
        before, after = ({tuple(r[k] for k in key): r for r in tables[row.table_name].collect()} for tables in (early, late))
        same = {k for k in before.keys() & after.keys() if before[k] == after[k]}
        expected = (len(after.keys() - before.keys()), len((before.keys() & after.keys()) - same), len(before.keys() - after.keys()), len(same))
        assert (row.inserted, row.updated, row.deleted, row.unchanged) == expected, row.table_name


def test_late_race_releases_its_results_and_a_stopped_update_is_repeated(spark, sf0001, tmp_path):
    landed = {table: load(spark, sf0001, table) for table in LANDED}
    race = Lakehouse(spark, sf0001).fact_results.groupBy("race_id").count().orderBy(F.desc("count"), "race_id").first()
    late = F.trim("raceId") == str(race.race_id)
    nothing = {table: df.limit(0) for table, df in landed.items()}
    stored = StoredLakehouse(spark, str(tmp_path))
    stored.update(landed | {"race_files": landed["race_files"].where(~late)})
    assert stored.tables["fact_results"].read().where(F.col("race_id") == race.race_id).count() == 0
    # The first attempt stops after the races were stored.
    rows = nothing | {"race_files": landed["race_files"].where(late)}
    with pytest.raises(KeyError):
        stored.update({"race_files": rows["race_files"]})
    assert stored.version() == 1
    stored.update(rows)
    for table, expected in Lakehouse(spark, sf0001).gold_tables().items():
        assert_same(stored.tables[table].read(), expected)


def test_only_buckets_with_changed_keys_are_written(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=32)
    table.replace(1, spark.range(1000), spark.range(1000).withColumn("value", F.lit(1)))
    some = spark.createDataFrame([(5, 2), (None, 3)], "id long, value int")
    table.replace(2, some, some)
    assert len(list((tmp_path / "rows" / "2").glob("_bucket=*"))) <= 2
    assert spark.read.parquet(str(tmp_path / "rows" / "2")).count() < 200
    assert {tuple(r) for r in table.read().where("value > 1").collect()} == {(5, 2)}
    table.replace(3, spark.range(1000), some.limit(0))
    assert table.read().count() == 0 and table.read(2).count() == 1000
    assert tuple(table.changes(2, 3, ["id"]).first()) == (0, 0, 1000, 0)
