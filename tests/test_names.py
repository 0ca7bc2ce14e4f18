import re

import pytest

from loadwright.operators.publish import Workspace
from loadwright.plans import names as NM
from tests.helpers import assert_bags_equal, assert_matches_sql

CASES = [
    (NM.name_lines_parse, NM.NAME_LINES_PARSE_SQL),
    (NM.name_gender_rejected_files, NM.NAME_GENDER_REJECTED_FILES_SQL),
    (NM.name_gender_refresh, NM.NAME_GENDER_REFRESH_SQL),
    (NM.name_gender_conflicts, NM.NAME_GENDER_CONFLICTS_SQL),
]

FILE_SCHEMA = "file_id bigint, url string, fetched_at timestamp_ntz, status int, body string"


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, query.__name__)


def _files(spark, bodies, status=200):
    import datetime as dt
    return spark.createDataFrame(
        [(i, f"u{i}", dt.datetime(2024, 1, 1, i), status, b) for i, b in enumerate(bodies, 1)],
        FILE_SCHEMA)


def test_delimited_text_goldens(spark):
    # made-up name lists covering blank lines, apostrophes, CRLF and a quoted comma
    files = _files(spark, ["name,gender\nAda,F\n\nO'Neil,M\nKim,\n", "name,gender\r\nAda,F\r\n",
                           "name,gender\nname,gender\n", 'name,gender\n"Lee, J",M\n',
                           "name,gender\n"])
    rows = [(r.url, r.name, r.gender) for r in NM.lookup_rows(files).collect()]
    assert_bags_equal(rows, [("u1", "Ada", "F"), ("u1", "O'Neil", "M"), ("u1", "Kim", ""),
                             ("u2", "Ada", "F"), ("u3", "name", "gender")])
    rejected = {r.file_id: (r.reason, r.bad_lines, r.first_bad_line)
                for r in NM.file_verdicts(files).where("reason is not null")
                .selectExpr("file_id", "reason", "size(bad) as bad_lines",
                            "array_min(bad) as first_bad_line").collect()}
    assert rejected == {4: ("arity", 1, 1)}


def test_refresh_replaces_table_and_keeps_it_on_failure(spark):
    ws = Workspace(spark)
    target = ws.create_empty("name_gender", "url STRING, name STRING, gender STRING")
    NM.refresh_lookup(spark, _files(spark, ["name,gender\nAda,F\n"]), target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("u1", "Ada", "F")]
    bad = spark.createDataFrame([(1, "u1", None, 200, "x")], FILE_SCHEMA).selectExpr(
        "file_id", "url", "fetched_at", "status", "cast(body as int) as body")
    with pytest.raises(Exception):
        NM.refresh_lookup(spark, bad, target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("u1", "Ada", "F")]


def test_gender_model_out_of_fold_accuracy(spark, sf001):
    rows = NM.gender_from_name_model(spark, sf001).collect()
    assert rows and all(0.0 <= r.p_female <= 1.0 and 0 <= r.fold < 5 for r in rows)
    assert len({r.name for r in rows}) == len(rows)
    acc = sum(r.predicted == r.label for r in rows) / len(rows)
    assert acc >= 0.70, acc


def test_bodies_are_not_shuffled_to_choose_files(spark, sf001, capsys):
    files = spark.read.parquet(f"{sf001}/gender_files.parquet")
    NM.chosen_files(files).explain("formatted")
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert exchanged and not any("body" in columns for columns in exchanged)
