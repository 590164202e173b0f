"""Route and stop number parsing (ids below are made up for the tests)."""

from pyspark.sql import functions as F

from delayflow.functions.ids import route_number, stop_number

CASES = [
    ("OP_0050", 50, 50), ("OP_F01234", None, 1234), ("OP_001234", 1234, 1234), ("OP_901234", 901234, 1234),
    ("OP_F01234_2", None, 1234), ("OP_-7", -7, 7), ("OP_ 12", None, 12), ("OP_1.5", None, None),
    ("OP_CSF01", None, None), ("OP_99999999999", None, None), ("OP_F", None, None), ("OP_", None, None),
    ("OP__12", None, None), ("OP", None, None), (None, None, None), ("ntr_0042", 42, 42),
    ("NTR_0017_b", 17, 17), ("NTR_F00431 ", None, None), ("stop-431", None, None),
    ("NTR_١٢", None, None),
]


def test_id_parsing_table(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    out = df.select("raw", route_number(F.col("raw")).alias("r"), stop_number(F.col("raw")).alias("s")).collect()
    got = {row["raw"]: (row["r"], row["s"]) for row in out}
    for raw, route, stop in CASES:
        assert got[raw] == (route, stop), raw
