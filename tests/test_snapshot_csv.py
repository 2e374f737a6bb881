from optionlake.sources.stages import read_snapshot_csv, write_snapshot_csv


def test_texts_survive_the_csv(spark, scratch):
    # Made-up texts with what CSV files often lose.
    texts = [" blanks ", "two\nlines", 'a "quoted" word', "back\\slash", "comma, here", None]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    back = read_snapshot_csv(spark, write_snapshot_csv(df, f"{scratch}/csv"), df.schema)
    assert [r.t for r in back.orderBy("n").collect()] == texts


def test_empty_text_and_null_stay_apart(spark, scratch):
    rows = spark.createDataFrame([("a", "", 1.5), ("", None, None), (None, " ", 0.0), (None, None, None)], "ticker string, option_type string, strike_price double")
    write_snapshot_csv(rows, f"{scratch}/texts")
    back = read_snapshot_csv(spark, f"{scratch}/texts", rows.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
