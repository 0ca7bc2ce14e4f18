"""Spreadsheet tab loads: header promotion, echo removal, cell cleaning, CSV.

Inputs: ``sheet_grid`` (one row per grid row of every exported tab, cells as
an array) and ``sheet_targets`` (which tab goes to which table, and how).

For each listed tab: rows above ``header_line`` are dropped, the header row
names the columns (uncleaned), later rows equal to the header are dropped,
blank rows stay. With ``remove_dollar_comma`` every '$' and ',' is deleted
from the kept cells; then with ``rate_to_float`` every cell ending in '%'
becomes its fraction (``'50%'`` gives ``'0.5'``). A tab is rejected, and its
target left as it was, when it is missing, its header line lies past its
last row, its header repeats a name, or a '%' cell is not numeric.

All listed tabs are processed by one plan. Per-tab facts (last row, header
cells, rejection) are small aggregates joined back by target; only cells that
end in '%' reach Python, for the shortest round-trip decimal text.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import is_bad_percent, percent_to_fraction, strip_currency
from ..operators.loads import full_refresh
from ..operators.numbering import number_within_groups
from ..operators.publish import Workspace, table_exists
from ..session import checkpoint_root, unique_suffix, work_path
from ..sources.tables import read_table


def _grid(spark, data_dir):
    return read_table(spark, data_dir, "sheet_grid")


def _targets(spark, data_dir):
    return read_table(spark, data_dir, "sheet_targets")


def resolve_tabs(targets: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid rows of each listed tab, with the target's settings.

    A listed tab names a tab title, or is NULL for the sheet's first tab.
    """
    t = targets.distinct().withColumnRenamed("tab", "listed_tab")
    g = grid.select("sheet", "tab", "tab_index", "row_no", "cells")
    named = (t.where(F.col("listed_tab").isNotNull())
             .join(g, (t.sheet == g.sheet) & (t.listed_tab == g.tab))
             .drop(g.sheet))
    first = (t.where(F.col("listed_tab").isNull())
             .join(g.where(F.col("tab_index") == 0), "sheet"))
    cols = ["target_table", "sheet", "listed_tab", "header_line", "remove_dollar_comma",
            "rate_to_float", "row_no", "cells"]
    return named.select(*cols).unionByName(first.select(*cols))


def _cleaned_cell(cell: Column, remove_dollar_comma: Column) -> Column:
    return F.when(remove_dollar_comma == 1, strip_currency(cell)).otherwise(cell)


def tab_verdicts(targets: DataFrame, grid: DataFrame,
                 materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(verdicts, kept): one row per distinct target with its header and
    rejection reason; and the kept data rows of every listed tab.

    With ``materialize`` the kept rows are checkpointed (written once to the
    shared checkpoint folder), because the load reads them twice: for the
    percent check and for the cells it publishes.
    """
    rows = resolve_tabs(targets, grid)
    facts = (rows.groupBy("target_table")
             .agg(F.max("row_no").alias("last_row"),
                  F.max(F.when(F.col("row_no") == F.col("header_line"), F.col("cells")))
                  .alias("header")))
    kept = (rows.join(facts.select("target_table", "header"), "target_table")
            .where((F.col("row_no") > F.col("header_line"))
                   & ~F.coalesce(F.col("cells") == F.col("header"), F.lit(False))))
    if materialize:
        checkpoint_root(kept.sparkSession)
        kept = kept.checkpoint(eager=True)
    bad_pct = (kept.where(F.col("rate_to_float") == 1)
               .select("target_table", F.exists(
                   "cells", lambda c: is_bad_percent(
                       _cleaned_cell(c, F.col("remove_dollar_comma")))).alias("bad"))
               .groupBy("target_table").agg(F.max("bad").alias("bad_percent")))
    t = targets.distinct()
    v = (t.join(facts, "target_table", "left").join(bad_pct, "target_table", "left"))
    reason = (F.when(F.col("last_row").isNull(), "missing_tab")
              .when(F.col("header_line") > F.col("last_row"), "header_past_end")
              .when(F.size(F.array_distinct("header")) < F.size("header"), "duplicate_header")
              .when(F.coalesce(F.col("bad_percent"), F.lit(False)), "bad_percent"))
    return v.withColumn("reason", reason), kept


def sheet_tab_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tabs that can't be loaded, with the first reason that applies."""
    v, _ = tab_verdicts(_targets(spark, data_dir), _grid(spark, data_dir))
    return (v.where(F.col("reason").isNotNull())
            .select("target_table", "sheet", "tab", "reason"))


def loaded_cells_from(verdicts: DataFrame, kept: DataFrame) -> DataFrame:
    """(target_table, row_no, pos, column_name, value) of every accepted tab."""
    ok = verdicts.where(F.col("reason").isNull()).select("target_table")
    cells = (kept.join(ok, "target_table", "left_semi")
             .select("target_table", "row_no", "remove_dollar_comma", "rate_to_float",
                     "header", F.posexplode("cells").alias("pos", "cell")))
    cleaned = cells.select(
        "target_table", "row_no", "pos", "rate_to_float",
        F.get(F.col("header"), F.col("pos")).alias("column_name"),
        _cleaned_cell(F.col("cell"), F.col("remove_dollar_comma")).alias("value"))
    # only percentage cells of tabs with rate_to_float cross into Python
    pct = (F.col("rate_to_float") == 1) & F.col("value").endswith("%")
    converted = (cleaned.where(pct)
                 .withColumn("value", percent_to_fraction(F.col("value"))))
    plain = cleaned.where(~F.coalesce(pct, F.lit(False)))
    return (plain.unionByName(converted)
            .select("target_table", "row_no", "pos", "column_name", "value"))


def loaded_cells(targets: DataFrame, grid: DataFrame) -> DataFrame:
    return loaded_cells_from(*tab_verdicts(targets, grid))


def sheet_tab_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_cells(_targets(spark, data_dir), _grid(spark, data_dir)).select(
        "target_table", "row_no", "column_name", "value")


def csv_field(c: Column) -> Column:
    """A CSV field: quoted (inner quotes doubled) when it holds a comma, a
    double quote, CR or LF; unchanged otherwise."""
    c = F.coalesce(c, F.lit(""))
    return F.when(c.rlike('[,"\r\n]'),
                  F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(c)


def csv_line(cells: Column) -> Column:
    return F.array_join(F.transform(cells, csv_field), ",")


def csv_lines_from(verdicts: DataFrame, cells: DataFrame) -> DataFrame:
    """(target_table, line_no, line): header line 0, then kept rows in
    row_no order, cleaned like the load."""
    rows = (cells.groupBy("target_table", "row_no")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("f"))
            .select("target_table", "row_no",
                    csv_line(F.transform("f", lambda x: x["value"])).alias("line")))
    numbered = number_within_groups(rows, "target_table", "row_no", out="line_no")
    headers = (verdicts.where(F.col("reason").isNull())
               .select("target_table", F.lit(0).cast("long").alias("line_no"),
                       csv_line(F.col("header")).alias("line")))
    return headers.unionByName(numbered.select("target_table",
                                               F.col("line_no").cast("long"), "line"))


def csv_lines(targets: DataFrame, grid: DataFrame) -> DataFrame:
    verdicts, kept = tab_verdicts(targets, grid)
    return csv_lines_from(verdicts, loaded_cells_from(verdicts, kept))


def sheet_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted tab as CSV text lines, staged under schema-table keys.

    The lines are checkpointed once, then both staged and returned, so the
    tabs are not processed twice.
    """
    checkpoint_root(spark)
    lines = csv_lines(_targets(spark, data_dir), _grid(spark, data_dir)).checkpoint(eager=True)
    root = work_path(spark, "staged", "sheets")
    stage_csv_lines(lines, root, schema="sheets")
    return lines


def stage_csv_lines(lines: DataFrame, root: str, schema: str) -> str:
    """Write one CSV object per target, ``<schema>-<table>`` under ``root``, in order of line_no.

    An earlier object of the same target is replaced; those of others stay.
    """
    keyed = lines.withColumn("key", F.concat(F.lit(f"{schema}-"), "target_table"))
    (keyed.repartition("key").sortWithinPartitions("key", "line_no")
     .select("key", "line").write.mode("overwrite").partitionBy("key")
     .option("partitionOverwriteMode", "dynamic").option("encoding", "UTF-8").text(root))
    return root


def column_fields(header: list[str]) -> list[T.StructField]:
    """Columns named as in the header, with the exact text as their comment.

    Tables tell names apart without regard to case and need one, so a name
    that is empty or taken gets its position added.
    """
    fields, taken = [], {name.lower() for name in header}
    used: set[str] = set()
    for position, text in enumerate(header, 1):
        name = text
        while not name or name.lower() in used or (name != text and name.lower() in taken):
            name = f"{name or 'column'}_{position}"
        used.add(name.lower())
        fields.append(T.StructField(name, T.StringType(), metadata={"comment": text}))
    return fields


def replace_each(replace: Callable[[Row], None], targets: list[Row], parallel_loads: int) -> list[str]:
    """Replace all targets, several at once; a failing one doesn't stop the others.

    Returns the replaced tables, or raises all failures once the rest is done.
    """
    def attempt(row: Row) -> Exception | None:
        try:
            replace(row)
        except Exception as failure:
            failure.add_note(f"while loading {row.target_table}")
            return failure
        return None

    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        failures = [x for x in pool.map(attempt, targets) if x]
    if failures:
        raise ExceptionGroup("some tabs could not be loaded", failures)
    return [row.target_table for row in targets]


#: How staged files are read. Fields are never left empty: an empty text is quoted,
#: and NULL has a mark of its own, so that a line of one field is not taken for blank.
NULL_MARK = "\u0000"
STAGED_CSV = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "nullValue": NULL_MARK, "emptyValue": ""}
#: Types whose text a CSV table reads back as the same value.
CSV_TYPES = r"STRING|TINYINT|SMALLINT|INT|BIGINT|DOUBLE|DECIMAL\([0-9, ]+\)|BOOLEAN"


def stage_tabs(verdicts: DataFrame, cells: DataFrame, schema: str) -> dict[str, str]:
    """Stage the tabs in ``verdicts`` as CSV, all in one write; returns each target's folder.

    Every load has folders of its own, since tables may read from them.
    """
    spark = cells.sparkSession
    root = work_path(spark, "staged", f"{schema}-loads-{unique_suffix()}")
    field = F.when(F.col("value") == "", '""').when(F.col("value").isNull(), NULL_MARK).otherwise(
        csv_field(F.col("value")))
    width = verdicts.select("target_table", F.size("header").alias("width"), csv_line(
        F.col("header")).alias("line"))
    rows = (cells.select("target_table", F.col("row_no").alias("line_no"), F.struct("pos", field.alias("text"))
                         .alias("field"))
            .groupBy("target_table", "line_no").agg(F.array_sort(F.collect_list("field")).alias("f"))
            .join(width.select("target_table", "width"), "target_table")
            .select("target_table", "line_no", F.array_join(F.concat(
                F.col("f.text"), F.array_repeat(F.lit('""'), F.greatest(
                    F.col("width") - F.size("f"), F.lit(0)))), ",").alias("line")))
    first = width.select("target_table", F.lit(-1).cast("long").alias("line_no"), "line")
    stage_csv_lines(first.unionByName(rows), root, schema)
    # folder names escape what a path can't hold, so they are looked up
    staged = spark.read.format("binaryFile").load(root).select("key", "path").collect()
    return {r.key.removeprefix(f"{schema}-"): r.path.rpartition("/")[0] for r in staged}


def replace_from_stage(spark: SparkSession, folder: str, fields: list[T.StructField],
                       target: str) -> None:
    """Replace ``target`` as a whole by the rows staged in ``folder``.

    A new table is only registered over its folder, which takes no Spark job. A
    table that exists keeps its column names and types and gets the rows written.
    """
    plain = all(re.fullmatch(CSV_TYPES, f.dataType.simpleString().upper()) for f in fields)
    if plain and not table_exists(spark, target):
        spark.catalog.createTable(target, path=folder, source="csv", schema=T.StructType(fields),
                                  **STAGED_CSV)
        return
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    staged = spark.read.schema(texts).options(**STAGED_CSV).csv(folder)
    full_refresh(spark, staged.select(*(
        F.col(quoted_column(f.name)).cast(f.dataType).alias(f.name, metadata=f.metadata)
        for f in fields)), target)


def load_tabs(spark: SparkSession, targets: DataFrame, grid: DataFrame,
              workspace: Workspace, schema: str = "sheets",
              parallel_loads: int = 8) -> tuple[list[str], DataFrame]:
    """Stage every accepted tab as CSV with a header line, then replace each
    target table from its staged object. Rejected tabs leave their targets
    unchanged and do not stop the others.

    Returns the tables replaced and the loaded cells. All tabs are staged by one
    write; new tables take a catalog command each.
    """
    verdicts, kept = tab_verdicts(targets, grid, materialize=True)
    verdicts = verdicts.checkpoint(eager=True)
    cells = loaded_cells_from(verdicts, kept).checkpoint(eager=True)
    staged_at = stage_tabs(verdicts.where(F.col("reason").isNull()), cells, schema)
    accepted = verdicts.where(F.col("reason").isNull()).select("target_table", "header").collect()

    def replace(row: Row) -> None:
        replace_from_stage(spark, staged_at[row.target_table], column_fields(row.header),
                           workspace.table(row.target_table))

    return replace_each(replace, accepted, parallel_loads), cells


def quoted_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sheet_tab_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed tab into its own table; returns the loaded cells."""
    ws = Workspace(spark)
    _, cells = load_tabs(spark, _targets(spark, data_dir), _grid(spark, data_dir), ws)
    return cells.select("target_table", "row_no", "column_name", "value")


# --------------------------------------------------------------------------
# Typed loads: every value cast to the target column's declared type

REPORT_COLUMNS = ("target_table", "status", "rows", "bad_values", "first_bad_row",
                  "first_bad_column")


def value_fits(value: Column, data_type: Column, types: list[str]) -> Column:
    """True when ``value`` is empty or casts to ``data_type``, one of ``types``."""
    fits = F.lit(False)
    for t in types:
        fits = F.when(data_type == t, value.try_cast(t).isNotNull()).otherwise(fits)
    return (value == "") | fits


def typed_cells(cells: DataFrame, declared: DataFrame) -> DataFrame:
    """Cells with their declared type (STRING when undeclared) and fit flag."""
    d = declared.select("target_table", "column_name", F.upper("data_type").alias("data_type"))
    types = [r[0] for r in d.select("data_type").distinct().collect()]
    x = cells.join(d, ["target_table", "column_name"], "left").withColumn(
        "data_type", F.coalesce(F.col("data_type"), F.lit("STRING")))
    return x.withColumn("fits", value_fits(F.col("value"), F.col("data_type"), [*types, "STRING"]))


def typed_load_report(verdicts: DataFrame, typed: DataFrame) -> DataFrame:
    """Per listed tab: loaded, refused for a bad value, or rejected."""
    per = (typed.groupBy("target_table")
           .agg(F.countDistinct("row_no").alias("rows"),
                F.count_if(~F.col("fits")).alias("bad_values"),
                F.min(F.when(~F.col("fits"), F.struct("row_no", "pos", "column_name")))
                .alias("first_bad")))
    x = verdicts.select("target_table", "reason").join(per, "target_table", "left")
    status = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.coalesce(F.col("bad_values"), F.lit(0)) > 0, F.lit("bad_value"))
              .otherwise(F.lit("loaded")))
    return x.select("target_table", status.alias("status"),
                    F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                    F.coalesce(F.col("bad_values"), F.lit(0)).alias("bad_values"),
                    F.col("first_bad.row_no").alias("first_bad_row"),
                    F.col("first_bad.column_name").alias("first_bad_column"))


def load_tabs_typed(spark: SparkSession, targets: DataFrame, grid: DataFrame,
                    declared: DataFrame, workspace: Workspace,
                    parallel_loads: int = 8) -> DataFrame:
    """Load every accepted tab with each value cast to its declared type.

    ``declared`` holds (target_table, column_name, data_type). A tab with a
    value that does not fit its column's type is refused as a whole and its
    target keeps its rows; the others are replaced. Returns the load report.
    """
    verdicts, kept = tab_verdicts(targets, grid, materialize=True)
    verdicts = verdicts.checkpoint(eager=True)
    typed = typed_cells(loaded_cells_from(verdicts, kept), declared).checkpoint(eager=True)
    report = typed_load_report(verdicts, typed).checkpoint(eager=True)
    # one row per loaded target, with the declared type of each of its columns
    types = typed.groupBy("target_table").agg(F.map_from_entries(F.collect_set(
        F.struct("column_name", "data_type"))).alias("types"))
    loaded = (report.where(F.col("status") == "loaded").select("target_table")
              .join(verdicts.select("target_table", "header"), "target_table"))
    loadable = loaded.join(types, "target_table", "left").collect()
    kinds = {kind for row in loadable for kind in (row.types or {}).values()} | {"STRING"}
    parsed = {kind: T.StructType.fromDDL(f"c {kind}")[0].dataType for kind in kinds}
    # numbers are staged as Spark writes them, which every reader of numbers takes
    text = F.col("value")
    for kind in kinds - {"STRING"}:
        value = F.when(F.col("value") != "", F.col("value"))
        if re.fullmatch(CSV_TYPES, kind):
            value = value.try_cast(kind).cast("string")
        text = F.when(F.col("data_type") == kind, value).otherwise(text)
    staged_at = stage_tabs(loaded, typed.select("target_table", "row_no", "pos", text.alias("value")), "typed")

    def replace(row: Row) -> None:
        fields = [T.StructField(field.name, parsed[(row.types or {}).get(name, "STRING")],
                                metadata=field.metadata)
                  for name, field in zip(row.header, column_fields(row.header))]
        replace_from_stage(spark, staged_at[row.target_table], fields, workspace.table(row.target_table))

    replace_each(replace, loadable, parallel_loads)
    return report.select(*REPORT_COLUMNS)


# --------------------------------------------------------------------------
# Column types proposed for the tables that tabs are loaded into

_DIGITS = r"(0|[1-9][0-9]*)"


def holding_types(value: Column) -> dict[str, Column]:
    """For each type, narrowest first, whether it holds the text ``value``.

    Only plain numbers count: no spaces, '+', exponents or needless leading zeros.
    """
    whole = F.when(value.rlike(rf"\A-?{_DIGITS}\z"), value.try_cast("bigint"))
    return {"INT": F.coalesce(whole.between(-(1 << 31), (1 << 31) - 1), F.lit(False)),
            "BIGINT": whole.isNotNull(),
            "DECIMAL(12,2)": value.rlike(r"\A-?(0|[1-9][0-9]{0,9})(\.[0-9]{1,2})?\z"),
            "DOUBLE": value.rlike(rf"\A-?{_DIGITS}(\.[0-9]+)?\z"),
            "STRING": F.lit(True)}


def column_types(verdicts: DataFrame, cells: DataFrame, declared: DataFrame) -> DataFrame:
    """One row per column of each accepted tab with the narrowest type for its values.

    ``declared`` holds (target_table, position, column_type). ``misfits`` counts the
    values that the declared type doesn't hold, and is NULL for types other than the
    five proposed ones. A column without values gets STRING.
    """
    filled = cells.where(F.col("value") != "")
    counts = filled.groupBy("target_table", "pos").agg(F.map_from_arrays(
        F.array(*(F.lit(t) for t in holding_types(F.col("value")))),
        F.array(*(F.count_if(~holds) for holds in holding_types(F.col("value")).values())))
        .alias("misfits_of"))
    columns = (verdicts.where(F.col("reason").isNull())
               .select("target_table", F.posexplode("header").alias("pos", "column_name")))
    known = declared.dropDuplicates(["target_table", "position"]).select(
        "target_table", (F.col("position") - 1).alias("pos"), F.col("column_type").alias("declared_type"))
    kind = F.upper("declared_type")
    fitting = F.map_keys(F.map_filter("misfits_of", lambda _, n: n == 0))
    none = F.when(kind.isin(*holding_types(F.lit(""))), F.lit(0).cast("long"))
    return (columns.join(counts, ["target_table", "pos"], "left")
            .join(known, ["target_table", "pos"], "left")
            .select("target_table", (F.col("pos") + 1).alias("position"), "column_name",
                    F.coalesce(F.get(fitting, F.lit(0)), F.lit("STRING")).alias("proposed_type"),
                    "declared_type",
                    F.when(F.col("misfits_of").isNull(), none)
                    .otherwise(F.try_element_at("misfits_of", kind)).alias("misfits")))


def sheet_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types for the tables of all listed tabs, and how their declared types do."""
    verdicts, kept = tab_verdicts(_targets(spark, data_dir), _grid(spark, data_dir))
    return column_types(verdicts, loaded_cells_from(verdicts, kept),
                        read_table(spark, data_dir, "sheet_target_columns"))
