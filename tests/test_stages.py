"""Parts of a stage read back as one table."""

from optionlake import schemas
from optionlake.sources.stages import union_parts, write_stage


def test_only_columns_kept_in_folders_are_read_from_them(spark, scratch):
    # Closes made up for the test; one root looks like a number, and one is missing.
    rows = [(root, None, close) for root, close in [("1234", 1.5), ("QVX", 2.5), (None, 3.5), ("1234", None)]]
    path = write_stage(spark.createDataFrame(rows, schemas.CLOSES), f"{scratch}/closes", ("underlying_root",))
    union = union_parts(spark, path, schemas.CLOSES)
    assert sorted(map(tuple, union.collect()), key=str) == sorted(rows, key=str)
    plan = union._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_extract") == 1
