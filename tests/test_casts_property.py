import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from model import lenient_double, lenient_int, strict_date
from salestream.functions.casts import lenient_double as spark_double
from salestream.functions.casts import lenient_int as spark_int
from salestream.functions.casts import strict_date as spark_date

# Made-up field values built from the characters that matter to the casts.
ALPHABET = "0123456789+-.eE ,\tNnaIifty₹x/:"
values = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12),
                            st.from_regex(r"\A[ ]?[+-]?[0-9]{0,11}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ ]?\Z"),
                            st.dates().map(lambda d: d.isoformat())), min_size=1, max_size=60)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_match_model(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)

    @settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
    @given(values)
    def check(batch):
        df = spark.createDataFrame([(v,) for v in batch], "v string")
        rows = df.select("v", spark_int(F.col("v")).alias("i"), spark_double(F.col("v")).alias("d"),
                         spark_date(F.col("v")).alias("t")).collect()
        for r in rows:
            assert r["i"] == lenient_int(r["v"]), r["v"]
            assert _same(r["d"], lenient_double(r["v"])), r["v"]
            assert r["t"] == strict_date(r["v"]), r["v"]

    try:
        check()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
