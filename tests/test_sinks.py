import pytest

from moneyflow.sources.sinks import publish, upsert_by_key


def test_upsert_keeps_other_keys_and_survives_a_failed_write(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_by_key(spark, spark.sql("SELECT 'a' name, 1 value"), path, ["name"])
    upsert_by_key(spark, spark.sql("SELECT 'b' name, 2 value"), path, ["name"])
    with pytest.raises(Exception, match="broken on purpose"):
        broken = spark.range(4).selectExpr("'b' name", "IF(id < 3, 5, CAST(raise_error('broken on purpose') AS INT)) value")
        upsert_by_key(spark, broken, path, ["name"])
    rows = upsert_by_key(spark, spark.sql("SELECT 'a' name, 3 value"), path, ["name"])
    assert rows.columns == ["name", "value"] and sorted(map(tuple, rows.collect())) == [("a", 3), ("b", 2)]


def test_published_rows_outlive_the_table(spark, tmp_path):
    path = str(tmp_path / "scores")
    first = publish(spark.range(5), path)
    publish(spark.range(7), path)
    assert (first.count(), spark.read.parquet(path).count()) == (5, 7)
