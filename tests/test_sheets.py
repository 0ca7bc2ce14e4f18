import re
from collections import defaultdict

import numpy as np
import pytest

from loadwright.operators.publish import Workspace
from loadwright.plans import sheets as SH
from tests.helpers import assert_bags_equal

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _brute(spark, data_dir):
    """Straightforward per-tab reading of the load rules, for comparison."""
    grid = spark.read.parquet(f"{data_dir}/sheet_grid.parquet").collect()
    targets = set(tuple(r) for r in spark.read.parquet(f"{data_dir}/sheet_targets.parquet").collect())
    tabs = defaultdict(list)
    for g in grid:
        tabs[(g.sheet, g.tab)].append(g)
        if g.tab_index == 0:
            tabs[(g.sheet, None)].append(g)
    rejects, cells, lines = [], [], []
    for sheet, tab, table, header_line, rdc, rtf in targets:
        rows = sorted(tabs.get((sheet, tab), []), key=lambda r: r.row_no)
        reason = None
        if not rows:
            reason = "missing_tab"
        elif header_line > rows[-1].row_no:
            reason = "header_past_end"
        header = next((list(r.cells) for r in rows if r.row_no == header_line), None)
        if reason is None and len(set(header)) < len(header):
            reason = "duplicate_header"
        kept = []
        if reason is None:
            for r in rows:
                if r.row_no <= header_line or list(r.cells) == header:
                    continue
                vals = [c.replace("$", "").replace(",", "") if rdc else c for c in r.cells]
                if rtf:
                    out = []
                    for v in vals:
                        if v.endswith("%"):
                            if not DECIMAL.match(v.strip("%").strip()):
                                reason = "bad_percent"
                                break
                            v = np.format_float_positional(float(v.strip("%")) / 100,
                                                           unique=True, trim="0")
                        out.append(v)
                    if reason:
                        break
                    vals = out
                kept.append((r.row_no, vals))
        if reason:
            rejects.append((table, sheet, tab, reason))
            continue

        def line(vals):
            return ",".join('"' + v.replace('"', '""') + '"' if re.search('[,"\r\n]', v) else v
                            for v in vals)
        lines.append((table, 0, line(header)))
        for i, (row_no, vals) in enumerate(kept, 1):
            lines.append((table, i, line(vals)))
            cells.extend((table, row_no, header[j], v) for j, v in enumerate(vals))
    return rejects, cells, lines


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sheet_jobs_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rejects, cells, lines = _brute(spark, d)
    assert_bags_equal([tuple(r) for r in SH.sheet_tab_rejects(spark, d).collect()], rejects)
    assert_bags_equal([tuple(r) for r in SH.sheet_tab_load_rows(spark, d).collect()], cells)
    assert_bags_equal([tuple(r) for r in SH.sheet_csv_export(spark, d).collect()], lines)


def test_grid_golden(spark):
    grid = spark.createDataFrame([
        ("s", "t", 0, 1, ["Q1 report", "", ""]),
        ("s", "t", 0, 2, ["item", "price", "rate"]),
        ("s", "t", 0, 3, ["nut, hex", "$1,200.50", "50%"]),
        ("s", "t", 0, 4, ["item", "price", "rate"]),
        ("s", "t", 0, 5, ["bolt", "$3", "1,250%"]),
        ("s", "t", 0, 6, ["", "", ""])],
        "sheet string, tab string, tab_index int, row_no bigint, cells array<string>")
    schema = ("sheet string, tab string, target_table string, header_line int, "
              "remove_dollar_comma int, rate_to_float int")
    both = spark.createDataFrame([("s", "t", "out", 2, 1, 1)], schema)
    got = SH.loaded_cells(both, grid).select("row_no", "column_name", "value").collect()
    assert_bags_equal([tuple(r) for r in got], [
        (3, "item", "nut hex"), (3, "price", "1200.50"), (3, "rate", "0.5"),
        (5, "item", "bolt"), (5, "price", "3"), (5, "rate", "12.5"),
        (6, "item", ""), (6, "price", ""), (6, "rate", "")])
    pct_only = spark.createDataFrame([("s", "t", "out", 2, 0, 1)], schema)
    v, _ = SH.tab_verdicts(pct_only, grid)
    assert [r.reason for r in v.collect()] == ["bad_percent"]


def test_load_tabs_publishes_each_target(spark, sf001):
    ws = Workspace(spark)
    done, _ = SH.load_tabs(spark, SH._targets(spark, sf001), SH._grid(spark, sf001), ws)
    assert done
    cells = SH.sheet_tab_load_rows(spark, sf001)
    for table in done:
        want = cells.where(cells.target_table == table)
        rows = want.select("row_no").distinct().count()
        assert spark.table(ws.table(table)).count() == rows


def test_typed_load_refuses_tab_with_bad_value(spark):
    grid = spark.createDataFrame([
        ("s", "a", 0, 1, ["item", "qty"]), ("s", "a", 0, 2, ["bolt", "3"]),
        ("s", "a", 0, 3, ["nut", ""]),
        ("s", "b", 1, 1, ["item", "qty"]), ("s", "b", 1, 2, ["bolt", "three"])],
        "sheet string, tab string, tab_index int, row_no bigint, cells array<string>")
    targets = spark.createDataFrame([("s", "a", "ta", 1, 0, 0), ("s", "b", "tb", 1, 0, 0)],
                                    "sheet string, tab string, target_table string, "
                                    "header_line int, remove_dollar_comma int, rate_to_float int")
    declared = spark.createDataFrame([("ta", "qty", "BIGINT"), ("tb", "qty", "BIGINT")],
                                     "target_table string, column_name string, data_type string")
    ws = Workspace(spark)
    rep = {r.target_table: r for r in SH.load_tabs_typed(spark, targets, grid, declared, ws).collect()}
    assert rep["ta"].status == "loaded" and rep["tb"].status == "bad_value"
    assert (rep["tb"].first_bad_row, rep["tb"].first_bad_column) == (2, "qty")
    table = spark.table(ws.table("ta"))
    assert dict(table.dtypes) == {"item": "string", "qty": "bigint"}
    assert_bags_equal([tuple(r) for r in table.collect()], [("bolt", 3), ("nut", None)])
    assert not spark.catalog.tableExists(ws.table("tb"))


def test_staged_csv_objects_keep_line_order(spark, sf001, scratch_dir):
    import glob
    lines = SH.csv_lines(SH._targets(spark, sf001), SH._grid(spark, sf001))
    want = {}
    for r in lines.collect():
        want.setdefault(r.target_table, []).append((r.line_no, r.line))
    SH.stage_csv_lines(lines, scratch_dir, "sheets")
    for table, rows in want.items():
        files = glob.glob(f"{scratch_dir}/key=sheets-{table}/part-*")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            text = fh.read()
        assert text == "".join(line + "\n" for _, line in sorted(rows))


GRID = "sheet string, tab string, tab_index int, row_no bigint, cells array<string>"
TARGETS = ("sheet string, tab string, target_table string, header_line int, remove_dollar_comma int, "
           "rate_to_float int")


def test_published_tables_keep_blank_rows_and_header_names(spark):
    grid = spark.createDataFrame([
        ("s", "one", 0, 1, ["note"]), ("s", "one", 0, 2, [""]), ("s", "one", 0, 3, ["x\ny"]),
        ("s", "one", 0, 4, [""]),
        ("s", "two", 1, 1, ["Amount", "amount", ""]), ("s", "two", 1, 2, ["1", "", "3,4"])], GRID)
    targets = spark.createDataFrame([("s", "one", "a:b", 1, 0, 0), ("s", "two", "c=d", 1, 0, 0)], TARGETS)
    ws = Workspace(spark)
    assert sorted(SH.load_tabs(spark, targets, grid, ws)[0]) == ["a:b", "c=d"]
    one, two = spark.table(ws.table("a:b")), spark.table(ws.table("c=d"))
    assert one.columns == ["note"] and sorted(r.note for r in one.collect()) == ["", "", "x\ny"]
    assert two.columns == ["Amount", "amount_2", "column_3"]
    assert [f.metadata["comment"] for f in two.schema] == ["Amount", "amount", ""]
    assert [tuple(r) for r in two.collect()] == [("1", "", "3,4")]


def test_staging_replaces_only_its_own_objects(spark, scratch_dir):
    def lines(*rows):
        return spark.createDataFrame(rows, "target_table string, line_no long, line string")

    SH.stage_csv_lines(lines(("a", 0, "old"), ("b", 0, "kept")), scratch_dir, "s")
    SH.stage_csv_lines(lines(("a", 0, "new")), scratch_dir, "s")
    assert {(r.key, r.value) for r in spark.read.text(scratch_dir).collect()} == {
        ("s-a", "new"), ("s-b", "kept")}


def test_a_failing_target_does_not_stop_the_others(spark):
    from pyspark.sql import Row

    done = []

    def replace(row):
        if row.target_table == "bad":
            raise ValueError("no")
        done.append(row.target_table)

    with pytest.raises(ExceptionGroup) as failures:
        SH.replace_each(replace, [Row(target_table=t) for t in ("a", "bad", "c")], 1)
    assert done == ["a", "c"] and len(failures.value.exceptions) == 1


def test_typed_load_takes_any_declared_type(spark):
    grid = spark.createDataFrame([("s", "a", 0, 1, ["item", "price"]), ("s", "a", 0, 2, ["", "3.50"])], GRID)
    targets = spark.createDataFrame([("s", "a", "prices", 1, 0, 0)], TARGETS)
    declared = spark.createDataFrame([("prices", "price", "DECIMAL(10,2)")],
                                     "target_table string, column_name string, data_type string")
    ws = Workspace(spark)
    assert SH.load_tabs_typed(spark, targets, grid, declared, ws).first().status == "loaded"
    row = spark.table(ws.table("prices")).first()
    assert row.item == "" and str(row.price) == "3.50"


def jobs_for_tabs(spark, load, count):
    """Spark jobs that ``load`` starts for ``count`` tabs of two rows."""
    grid = spark.createDataFrame([("s", f"t{i}", i, row, cells) for i in range(count) for row, cells in
                                  enumerate((["item", "n"], ["bolt", str(i)], ["nut"]), 1)], GRID)
    targets = spark.createDataFrame([("s", f"t{i}", f"t{i}", 1, 0, 0) for i in range(count)], TARGETS)
    tracker = spark.sparkContext.statusTracker()
    before = max(tracker.getJobIdsForGroup(None), default=0)
    load(targets, grid)
    return max(tracker.getJobIdsForGroup(None)) - before


def test_jobs_do_not_grow_with_the_tabs(spark):
    ws = Workspace(spark)
    few = jobs_for_tabs(spark, lambda *tables: SH.load_tabs(spark, *tables, Workspace(spark)), 2)
    many = jobs_for_tabs(spark, lambda *tables: SH.load_tabs(spark, *tables, ws), 24)
    assert many <= few + 5
    want = [("bolt", "23"), ("nut", "")]
    assert sorted(map(tuple, spark.table(ws.table("t23")).collect())) == want
    # tables that exist are replaced as well
    jobs_for_tabs(spark, lambda *tables: SH.load_tabs(spark, *tables, ws), 2)
    assert sorted(map(tuple, spark.table(ws.table("t1")).collect())) == [("bolt", "1"), ("nut", "")]


def test_typed_loads_take_no_jobs_for_each_tab(spark):
    declared = spark.createDataFrame([(f"t{i}", "n", "INT") for i in range(24)],
                                     "target_table string, column_name string, data_type string")
    ws = Workspace(spark)
    few = jobs_for_tabs(spark, lambda *tables: SH.load_tabs_typed(
        spark, *tables, declared, Workspace(spark)), 2)
    many = jobs_for_tabs(spark, lambda *tables: SH.load_tabs_typed(spark, *tables, declared, ws), 24)
    assert many <= few + 5
    assert {tuple(r) for r in spark.table(ws.table("t23")).collect()} >= {("bolt", 23)}


def test_typed_tables_hold_the_cast_values(spark):
    values = {"DOUBLE": [" 1e3 ", "-Infinity", "0.1", ""], "DECIMAL(12,2)": ["7", "0.5", "-3.25", ""],
              "BOOLEAN": ["yes", "F", "true", ""], "TIMESTAMP": ["2024-01-02", "2024-01-02 03:04:05", "", ""],
              "STRING": ["", "a,\"b\"", "x\ny", " "]}
    grid = spark.createDataFrame([("s", kind, 0, row, [text]) for kind, column in values.items()
                                  for row, text in enumerate(["v", *column], 1)], GRID)
    targets = spark.createDataFrame([("s", kind, kind, 1, 0, 0) for kind in values], TARGETS)
    declared = spark.createDataFrame([(kind, "v", kind) for kind in values],
                                     "target_table string, column_name string, data_type string")
    ws = Workspace(spark)
    for _ in range(2):  # into new tables, then into those that exist
        SH.load_tabs_typed(spark, targets, grid, declared, ws)
        for kind, column in values.items():
            table = spark.table(ws.table(kind))
            want = spark.createDataFrame([(x if x or kind == "STRING" else None,) for x in column],
                                         "v string").selectExpr(f"CAST(v AS {kind}) v")
            assert table.dtypes == want.dtypes
            assert_bags_equal([tuple(r) for r in table.collect()], [tuple(r) for r in want.collect()])
