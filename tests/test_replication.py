import pytest

from loadwright.plans import replication as R
from tests.helpers import assert_bags_equal, assert_matches_sql

CASES = [
    (R.nps_source_extract, R.NPS_SOURCE_EXTRACT_SQL),
    (R.nps_replicate_upsert, R.NPS_REPLICATE_UPSERT_SQL),
    (R.nps_replicate_diff, R.NPS_REPLICATE_DIFF_SQL),
    (R.nps_csv_roundtrip, R.NPS_SOURCE_EXTRACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, query.__name__)


def test_csv_roundtrip_is_exact_for_odd_values(spark, scratch_dir):
    import datetime as dt
    # made-up rows: NULLs in every nullable column and microsecond timestamps
    rows = [(1, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 10, 7),
            (2, None, None, None), (3, dt.datetime(2023, 12, 31, 23, 59, 59, 1), -1, None)]
    df = spark.createDataFrame(rows, R.schema_of("nps"))
    back = R.stage_extract(spark, df, "s", "t", root=scratch_dir)
    assert_bags_equal([tuple(r) for r in back.collect()], rows)


def test_malformed_stage_row_fails_the_read(spark, scratch_dir):
    from loadwright.sources.csv_stage import read_csv_typed
    path = f"{scratch_dir}/s-t"
    import os
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("1,2024-01-01 00:00:00.000000,5,9\nnot-a-number,,3,\n")
    with pytest.raises(Exception):
        read_csv_typed(spark, path, R.schema_of("nps")).collect()
