import pytest
from pyspark.sql import functions as F

from loadwright.plans import sheets as S

#: What each text is, by the narrowest type that holds it.
TEXTS = {"0": "INT", "-12": "INT", "2147483647": "INT", "2147483648": "BIGINT",
         "9223372036854775807": "BIGINT", "9223372036854775808": "DOUBLE", "1.5": "DECIMAL(12,2)",
         "-0.25": "DECIMAL(12,2)", "1234567890.12": "DECIMAL(12,2)", "12345678901.1": "DOUBLE",
         "0.125": "DOUBLE", "007": "STRING", "+1": "STRING", "1e3": "STRING", " 1": "STRING",
         "1.": "STRING", ".5": "STRING", "1\n": "STRING", "n/a": "STRING", "٣": "STRING"}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_narrowest_type_of_single_values(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = spark.createDataFrame([(t,) for t in TEXTS], "t string")
        held = values.select("t", *(h.alias(n) for n, h in S.holding_types(F.col("t")).items())).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {r.t: next(n for n in r.asDict() if n != "t" and r[n]) for r in held} == TEXTS


def test_types_and_misfits_of_tabs(spark):
    # a made-up sheet: mixed numbers, an empty column, text; a tab without rows; a missing tab
    grid = spark.createDataFrame(
        [("s", "full", 0, 1, ["id", "price", "none", "note", "more"]),
         ("s", "full", 0, 2, ["1", "$1,200.50", "", "x", "7"]),
         ("s", "full", 0, 3, ["3000000000", "3", "", "5", "7"]),
         ("s", "full", 0, 4, ["", "4", "", "5", "x"]),
         ("s", "bare", 1, 1, ["only"])],
        "sheet string, tab string, tab_index int, row_no bigint, cells array<string>")
    targets = spark.createDataFrame(
        [("s", "full", "full", 1, 1, 0), ("s", "bare", "bare", 1, 0, 0), ("s", "gone", "gone", 1, 0, 0)],
        "sheet string, tab string, target_table string, header_line int, remove_dollar_comma int, rate_to_float int")
    declared = spark.createDataFrame(
        [("full", 1, "INT"), ("full", 1, "INT"), ("full", 2, "DOUBLE"), ("full", 3, "INT"), ("full", 4, "BIGINT"),
         ("full", 5, "DATE")], "target_table string, position int, column_type string")
    verdicts, kept = S.tab_verdicts(targets, grid)
    rows = S.column_types(verdicts, S.loaded_cells_from(verdicts, kept), declared)
    assert [tuple(r) for r in rows.orderBy("target_table", "position").collect()] == [
        ("bare", 1, "only", "STRING", None, None),
        ("full", 1, "id", "BIGINT", "INT", 1),
        ("full", 2, "price", "DECIMAL(12,2)", "DOUBLE", 0),
        ("full", 3, "none", "STRING", "INT", 0),
        ("full", 4, "note", "STRING", "BIGINT", 1),
        ("full", 5, "more", "STRING", "DATE", None)]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_every_column_of_every_accepted_tab(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = S.sheet_column_types(spark, data_dir).collect()
    seen = {(r.target_table, r.column_name) for r in rows}
    cells = S.sheet_tab_load_rows(spark, data_dir).select("target_table", "column_name").distinct()
    assert len(seen) == len(rows) and {tuple(r) for r in cells.collect()} <= seen
