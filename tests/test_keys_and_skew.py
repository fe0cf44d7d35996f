"""Key constraints that refuse a load, and joins around a very frequent key."""

import pytest
from pyspark.errors import PySparkException

from helpers import normalized, rows
from tillslip.operators import skew
from tillslip.plans import pipeline as P
from tillslip.sources import tables as T


def test_bad_keys_leave_the_old_table(spark, tmp_path):
    frame = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id string, v string")
    assert P.load_keyed(frame("a", "b"), str(tmp_path), "t", "id").count() == 2
    for bad in (frame("a", "c", "a"), frame("a", None)):
        with pytest.raises(PySparkException, match="key violation in t.id"):
            P.load_keyed(bad, str(tmp_path), "t", "id")
        home = f"{tmp_path}/t"
        stored = T.read_version(spark, home, "t", T.latest_version(spark, home))
        assert sorted(rows(stored)) == [("a", "x"), ("b", "x")]
    assert P.load_keyed(frame(), str(tmp_path), "t", "id").count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_give_the_rows_of_a_plain_join(spark, how):
    left = spark.range(5000).selectExpr(
        "id", "case when id % 3 = 0 then 'hot' when id % 3 = 1 and id < 900 then 'gone' when id % 50 = 2 then null "
              "else concat('u', id) end as user")
    right = spark.range(0, 5000, 2).selectExpr("concat('u', id) as user", "id as age").unionByName(
        spark.createDataFrame([("hot", 1)], "user string, age long"))
    assert set(skew.hot_keys(left, "user")) == {"hot", "gone"}
    got = skew.join_around_hot_keys(left, right, "user", how)
    assert normalized(rows(got)) == normalized(rows(left.join(right, "user", how)))
    # Without any frequent key.
    few = left.where("user like 'u%'")
    assert skew.hot_keys(few, "user", 0.5) == []
