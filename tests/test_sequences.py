"""The previous row within groups, checked against a window lag on built rows with one hot group."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from dispensary.operators.sequences import previous_in_group


def test_previous_row_with_a_hot_group_spread_over_days(spark):
    start = datetime(2024, 1, 1)
    rows = [("C1", "D1", f"R{i:05d}", start + timedelta(days=i % 97, hours=i), 30 + i % 3) for i in range(3000)]
    rows += [("C2", None, f"S{i:03d}", start + timedelta(days=i), None if i % 4 else 60) for i in range(40)]
    rows += [(None, "D2", "T1", start, 90), (None, "D2", "T0", start, 30), ("C3", "D1", "U1", start, 30)]
    df = spark.createDataFrame(rows, "customer string, drug string, rx string, ts timestamp_ntz, supply int")
    got = previous_in_group(df, ["customer", "drug"], ["ts", "rx"], ["rx", "ts", "supply"], F.to_date("ts"))
    w = Window.partitionBy("customer", "drug").orderBy("ts", "rx")
    want = df.select("*", F.lag("rx").over(w).alias("prev_rx"), F.lag("ts").over(w).alias("prev_ts"),
                     F.lag("supply").over(w).alias("prev_supply"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.count() == len(rows)
