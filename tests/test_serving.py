"""Modelling table, request alignment and categorical encoding: shapes and invariants."""

from footfall.operators.encode import encode_categoricals


def test_encoding_drops_first_level_and_codes_many_levels(spark):
    df = spark.createDataFrame([(1, "b", "x1"), (2, "a", "x2"), (3, None, "x3"), (4, "b", None)],
                               "k int, small string, many string")
    out = {r["k"]: r for r in encode_categoricals(df, ["k"], ["small", "many"], max_dummies=2).collect()}
    assert "small__a" not in out[1] and out[1]["small__b"] == 1 and out[2]["small__b"] == 0
    assert out[3]["small__b"] == 0
    assert [out[k]["many__code"] for k in (1, 2, 3, 4)] == [0, 1, 2, -1]
