"""History of user attributes: against SQL, and day by day against all days at once."""

import pytest

from audiencelab.plans.dim_history import USER_DIM_HISTORY_SQL, extend_history, read_history, start_history, user_dim_history, value_runs
from tests.oracle import assert_matches_sql, normalised

DIMS = "user_id string, p_day string, city string, province string, region string, depth int, age int, gender string, platform string"


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_history_equals_sql(spark, data_root, size):
    assert_matches_sql(user_dim_history(spark, f"{data_root}/{size}"), f"{data_root}/{size}", USER_DIM_HISTORY_SQL)


def test_days_added_one_by_one(spark, tmp_path):
    def row(user, day, city=None, age=None):
        return user, day, city, None, None, None, age, None, None

    # Made-up snapshots: a user who is away for a day, two cities on one day, and a day without any value.
    rows = [row("u", "d1", "x", 30), row("u", "d2", "x", 31), row("u", "d2", "y", 31), row("u", "d2", "y", 31), row("v", "d1", "x"), row("v", "d3", "x"),
            row("u", "d3", "y", 31), row("w", "d4"), row("u", "d5", "y", 30), row("v", "d5", " X")]
    dims = spark.createDataFrame(rows, DIMS)
    root = str(tmp_path / "history")
    start_history(dims.where("p_day <= 'd2'"), root)
    for day in ("d3", "d4", "d4", "d5", "d5"):
        extend_history(dims, root, day)
    got = read_history(spark, root).collect()
    assert normalised(got) == normalised(value_runs(dims).collect())
    assert {tuple(r)[3:] for r in got if (r.user_id, r.value) == ("u", "y")} == {("d2", "d3"), ("d5", None)}
    assert {tuple(r)[3:] for r in got if (r.user_id, r.value) == ("v", "x")} == {("d1", "d1"), ("d3", "d3")}
    with pytest.raises(ValueError):
        extend_history(dims, root, "d0")


def test_no_snapshots(spark, tmp_path):
    spark.createDataFrame([], DIMS).write.parquet(str(tmp_path / "user_dims.parquet"))
    assert user_dim_history(spark, str(tmp_path)).count() == 0
