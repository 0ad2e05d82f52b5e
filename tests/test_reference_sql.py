import os

import duckdb

from salestream.plans import legacy
from salestream.plans.legacy_sql import (LEGACY_FIRST_SIGHTINGS_SQL, LEGACY_RUN_SEGMENTS_SQL, QUERY_LATEST_STATS_SQL,
                                         QUERY_NEW_PRODUCTS_SQL)


def _duck(d):
    con = duckdb.connect()
    for t in ("legacy_new_products", "legacy_stats"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def test_legacy_queries_match_reference_sql(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        d = os.path.join(data_root, folder)
        con = _duck(d)
        for fn, sql in ((legacy.query_new_products, QUERY_NEW_PRODUCTS_SQL),
                        (legacy.query_latest_stats, QUERY_LATEST_STATS_SQL),
                        (legacy.legacy_first_sightings, LEGACY_FIRST_SIGHTINGS_SQL),
                        (legacy.legacy_run_segments, LEGACY_RUN_SEGMENTS_SQL)):
            want = sorted(tuple(r) for r in con.execute(sql).fetchall())
            got = sorted(tuple(r) for r in fn(spark, d).collect())
            assert got == want, (folder, fn.__name__)
            # The same statements run on Spark SQL over the same tables.
            for t in ("legacy_new_products", "legacy_stats"):
                spark.read.parquet(f"{d}/{t}.parquet").createOrReplaceTempView(t)
            assert sorted(tuple(r) for r in spark.sql(sql).collect()) == want, (folder, "spark sql", fn.__name__)
