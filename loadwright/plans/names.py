"""Name-to-gender lookup: refresh from fetched CSV lists, audits, a model.

``gender_files`` holds every fetch of a handful of remote name lists. A file
is acceptable when its status is 200 and every data line has exactly two
comma-separated fields; one bad line rejects the whole file. The lookup is
rebuilt from each source url's newest acceptable file and replaces the table
as a whole.

File validity is decided inside each row with array functions; only the
chosen files are exploded into lines, so the expensive step scales with the
size of the published lookup rather than with every fetch ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import full_refresh
from ..operators.publish import Workspace
from ..session import checkpoint_root
from ..sources.tables import read_table
from ..sources.text import bad_line_numbers, data_lines


def _files(spark, data_dir):
    return read_table(spark, data_dir, "gender_files")


def distinct_files(files: DataFrame) -> DataFrame:
    """Repeated rows of a file_id are copies: keep one."""
    return files.dropDuplicates(["file_id"])


def name_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every status-200 file, split into fields."""
    files = distinct_files(_files(spark, data_dir).where(F.col("status") == 200))
    return data_lines(files, ("file_id",))


NAME_LINES_PARSE_SQL = """
WITH f AS (SELECT DISTINCT file_id, body FROM gender_files WHERE status = 200),
l AS (SELECT file_id, generate_subscripts(string_split(body, chr(10)), 1) - 1 AS line_no,
             unnest(string_split(body, chr(10))) AS raw FROM f),
c AS (SELECT file_id, line_no,
             CASE WHEN suffix(raw, chr(13)) THEN raw[1:length(raw) - 1] ELSE raw END AS line FROM l)
SELECT file_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
       CASE WHEN len(string_split(line, ',')) = 2 THEN string_split(line, ',')[1] END AS name,
       CASE WHEN len(string_split(line, ',')) = 2 THEN string_split(line, ',')[2] END AS gender
FROM c WHERE line_no > 0 AND line <> ''
"""


def file_verdicts(files: DataFrame) -> DataFrame:
    """Per distinct file: bad line numbers and the rejection reason (or NULL)."""
    f = distinct_files(files).select(
        "file_id", "url", "fetched_at", "status", "body",
        bad_line_numbers(F.col("body")).alias("bad"))
    reason = (F.when(F.col("status") != 200, "status")
              .when(F.size("bad") > 0, "arity"))
    return f.withColumn("reason", reason)


def rejected_files(files: DataFrame) -> DataFrame:
    """Rejected files, unchanged, with reason, bad_lines and first_bad_line."""
    v = file_verdicts(files).where(F.col("reason").isNotNull())
    arity = F.col("reason") == "arity"
    return v.select("file_id", "url", "fetched_at", "status", "body", "reason",
                    F.when(arity, F.size("bad")).alias("bad_lines"),
                    F.when(arity, F.array_min("bad")).alias("first_bad_line"))


def quarantine_files(spark: SparkSession, files: DataFrame, target: str) -> None:
    """Keep the rejected files' rows apart, unchanged, in ``target``."""
    full_refresh(spark, rejected_files(files), target)


def name_gender_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that can't be loaded, with the reason and the bad lines."""
    ws = Workspace(spark)
    target = ws.table("gender_files_rejected")
    quarantine_files(spark, _files(spark, data_dir), target)
    return spark.table(target).select("file_id", "url", "reason", "bad_lines",
                                      "first_bad_line")


NAME_GENDER_REJECTED_FILES_SQL = """
WITH f AS (SELECT DISTINCT file_id, url, status, body FROM gender_files),
l AS (SELECT file_id, generate_subscripts(string_split(body, chr(10)), 1) - 1 AS line_no,
             unnest(string_split(body, chr(10))) AS raw FROM f WHERE status = 200),
c AS (SELECT file_id, line_no,
             CASE WHEN suffix(raw, chr(13)) THEN raw[1:length(raw) - 1] ELSE raw END AS line FROM l),
b AS (SELECT file_id, COUNT(*) AS bad_lines, MIN(line_no) AS first_bad_line FROM c
      WHERE line_no > 0 AND line <> '' AND len(string_split(line, ',')) <> 2 GROUP BY 1)
SELECT file_id, url, 'status' AS reason, CAST(NULL AS INTEGER) AS bad_lines,
       CAST(NULL AS INTEGER) AS first_bad_line FROM f WHERE status <> 200
UNION ALL
SELECT f.file_id, f.url, 'arity', CAST(b.bad_lines AS INTEGER), CAST(b.first_bad_line AS INTEGER)
FROM f JOIN b ON f.file_id = b.file_id WHERE f.status = 200
"""


#: Up to so many chosen files, their ids are sent to every task that reads bodies.
BROADCAST_FILES = 1_000_000


def chosen_files(files: DataFrame) -> DataFrame:
    """(url, file_id) of each url's newest acceptable file.

    Bodies are judged where they are read; only ids and times are shuffled.
    """
    acceptable = files.where((F.col("status") == 200) & (F.size(bad_line_numbers(F.col("body"))) == 0))
    return (acceptable.groupBy("url").agg(F.max(F.struct("fetched_at", "file_id")).alias("newest"))
            .select("url", "newest.file_id"))


def lookup_rows(files: DataFrame) -> DataFrame:
    """(url, name, gender) from each url's newest acceptable file.

    The choice is written out first. Then only the bodies of chosen files leave the
    task that reads them, and only these are cut into lines.
    """
    checkpoint_root(files.sparkSession)
    chosen = chosen_files(files).select("file_id").checkpoint()
    if chosen.count() <= BROADCAST_FILES:
        chosen = F.broadcast(chosen)
    bodies = distinct_files(files.select("file_id", "url", "body").join(chosen, "file_id", "left_semi"))
    return data_lines(bodies, ("url",)).select("url", "name", "gender")


def refresh_lookup(spark: SparkSession, files: DataFrame, target: str) -> None:
    """Replace the lookup table as a whole (empty when nothing is acceptable)."""
    full_refresh(spark, lookup_rows(files), target)


def name_gender_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the name-to-gender lookup and publish it."""
    ws = Workspace(spark)
    target = ws.create_empty("name_gender", "url STRING, name STRING, gender STRING")
    refresh_lookup(spark, _files(spark, data_dir), target)
    return spark.table(target)


_REFRESH_SQL = """
WITH f AS (SELECT DISTINCT file_id, url, fetched_at, status, body FROM gender_files),
l AS (SELECT file_id, generate_subscripts(string_split(body, chr(10)), 1) - 1 AS line_no,
             unnest(string_split(body, chr(10))) AS raw FROM f WHERE status = 200),
c AS (SELECT file_id, line_no,
             CASE WHEN suffix(raw, chr(13)) THEN raw[1:length(raw) - 1] ELSE raw END AS line FROM l
      ),
d AS (SELECT * FROM c WHERE line_no > 0 AND line <> ''),
ok AS (SELECT * FROM f WHERE status = 200 AND file_id NOT IN
         (SELECT file_id FROM d WHERE len(string_split(line, ',')) <> 2)),
newest AS (SELECT file_id, url FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY url
           ORDER BY fetched_at DESC, file_id DESC) rn FROM ok) WHERE rn = 1),
lookup AS (SELECT n.url, string_split(d.line, ',')[1] AS name, string_split(d.line, ',')[2] AS gender
           FROM d JOIN newest n ON d.file_id = n.file_id)
"""

NAME_GENDER_REFRESH_SQL = _REFRESH_SQL + "SELECT url, name, gender FROM lookup"


def name_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the lookup lists with more than one gender value."""
    rows = lookup_rows(_files(spark, data_dir))
    return (rows.groupBy("name")
            .agg(F.countDistinct("gender").cast("int").alias("n_genders"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("gender")).alias("genders"))
            .where(F.col("n_genders") >= 2))


NAME_GENDER_CONFLICTS_SQL = _REFRESH_SQL + """
SELECT name, CAST(COUNT(DISTINCT gender) AS INTEGER) AS n_genders, COUNT(*) AS n_rows,
       list_sort(list_distinct(list(gender))) AS genders
FROM lookup GROUP BY name HAVING COUNT(DISTINCT gender) >= 2
"""


# --------------------------------------------------------------------------
# Gender from first names: multinomial naive Bayes on character n-grams,
# trained and scored with Spark aggregations and keyed joins.

FOLDS = 5


def name_features(name):
    """Character features of a name: first one and two letters, last one to
    three letters, and its length, each tagged with its kind."""
    low = F.lower(name)
    n = F.length(low)
    return F.array(
        F.concat(F.lit("b1:"), F.substring(low, 1, 1)),
        F.concat(F.lit("b2:"), F.substring(low, 1, 2)),
        F.concat(F.lit("e1:"), F.substring(low, -1, 1)),
        F.concat(F.lit("e2:"), F.right(low, F.lit(2))),
        F.concat(F.lit("e3:"), F.right(low, F.lit(3))),
        F.concat(F.lit("n:"), F.least(n, F.lit(12)).cast("string")))


def labelled_names(lookup: DataFrame) -> DataFrame:
    """(name, label, fold): majority of F/M labels per exact name, ties to F."""
    g = F.upper(F.regexp_replace(F.col("gender"), r"^\s+|\s+$", ""))
    votes = (lookup.where(g.isin("F", "M"))
             .groupBy("name")
             .agg(F.count_if(g == "F").alias("f"), F.count_if(g == "M").alias("m")))
    return votes.select(
        "name", F.when(F.col("f") >= F.col("m"), "F").otherwise("M").alias("label"),
        F.pmod(F.xxhash64("name"), F.lit(FOLDS)).cast("int").alias("fold"))


def out_of_fold_predictions(names: DataFrame, alpha: float = 1.0) -> DataFrame:
    """p_female of every name from a model trained on the other folds."""
    is_f = (F.col("label") == "F").cast("long")
    is_m = (F.col("label") == "M").cast("long")
    feats = names.select("name", "label", "fold",
                         F.explode(F.array_distinct(name_features(F.col("name")))).alias("feat"))
    # per-fold feature counts feed four aggregates; they are small, write them once
    in_fold = (feats.groupBy("fold", "feat")
               .agg(F.sum(is_f).alias("ff"), F.sum(is_m).alias("fm"))
               .checkpoint(eager=True))
    overall = (in_fold.groupBy("feat")
               .agg(F.sum("ff").alias("tf"), F.sum("fm").alias("tm")))
    vocab = overall.count()
    fold_totals = (in_fold.groupBy("fold").agg(F.sum("ff").alias("kf"), F.sum("fm").alias("km")))
    class_totals = in_fold.agg(F.sum("ff").alias("af"), F.sum("fm").alias("am")).first()
    fold_priors = (names.groupBy("fold")
                   .agg(F.sum(is_f).alias("pf"), F.sum(is_m).alias("pm")))
    prior_totals = names.agg(F.sum(is_f).alias("af"), F.sum(is_m).alias("am")).first()

    contrib = (feats.join(in_fold, ["fold", "feat"]).join(overall, "feat")
               .select("name", "label", "fold",
                       (F.log(F.col("tf") - F.col("ff") + alpha)
                        - F.log(F.col("tm") - F.col("fm") + alpha)).alias("c")))
    per_name = contrib.groupBy("name", "label", "fold").agg(
        F.sum("c").alias("evidence"), F.count(F.lit(1)).alias("k"))
    x = per_name.join(fold_totals, "fold").join(fold_priors, "fold")
    den_f = F.lit(float(class_totals["af"] or 0)) - F.col("kf") + alpha * vocab
    den_m = F.lit(float(class_totals["am"] or 0)) - F.col("km") + alpha * vocab
    prior = (F.log(F.lit(float(prior_totals["af"] or 0)) - F.col("pf") + alpha)
             - F.log(F.lit(float(prior_totals["am"] or 0)) - F.col("pm") + alpha))
    logit = prior + F.col("evidence") - F.col("k") * (F.log(den_f) - F.log(den_m))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
    return x.select("name", "label", "fold", p.alias("p_female"),
                    F.when(p >= 0.5, "F").otherwise("M").alias("predicted"))


def gender_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold gender predictions for every labelled name in the lookup."""
    checkpoint_root(spark)
    # the labelled names are read by every training and scoring step
    names = labelled_names(lookup_rows(_files(spark, data_dir))).checkpoint(eager=True)
    return out_of_fold_predictions(names)
