"""Audit how filters interact when they run one after another.

A filter that looks useful alone may remove little once others ran before it,
or may be the only one to remove good documents. Every filter gets a stored
table of the ids that fail it. What survives a prefix of filters is the rows
left after left-anti joins with their tables; what the next filter removes is
the left-semi join of the survivors with its own. The order within a prefix does
not change who survives it, so each set of filters is followed once and serves
every order that begins with it, and all sets of a size share one join. Most
rows need none: what fails no filter always stays, and what fails one filter is
removed by it in every order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, permutations
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.session import checkpoint_root, unique_suffix, work_path

#: Conditions under which a document fails, over ``text``, its ``words``, its
#: ``doc_id`` and ``first_id``, the least doc_id with the same text.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 5 * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": "doc_id > first_id",
}


def check_texts(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS
                ) -> DataFrame:
    """One narrow row per document with a boolean column per filter.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.
    Returns part (the source; NULL becomes ''), good, toxic and the filters; a
    condition that is NULL does not fail the document. A NULL text is empty. A
    row without doc_id fails no comparison of ids and has no labels. A document
    is good or toxic if any of its label rows says so. Repeated rows count each.
    """
    checkpoint_root(docs.sparkSession)
    late = [name for name, condition in filters.items() if "first_id" in condition]
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    # texts are read once; from here on a text is its digest
    seen = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", words)
            .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                    *(_fails(filters[name], name) for name in filters if name not in late))
            .checkpoint())
    first = (seen.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"),
                                         F.max(F.expr("toxic = 1")).alias("toxic"))
    return (seen.join(first, "digest", "left").join(marks, "doc_id", "left")
            .select("part", *(F.coalesce(name, F.lit(False)).alias(name)
                              for name in ("good", "toxic")),
                    *(_fails(filters[name], name) if name in late else name for name in filters)))


def _fails(condition: str, name: str) -> F.Column:
    return F.coalesce(F.expr(condition), F.lit(False)).alias(name)


def store_failures(checked: DataFrame, filters: Sequence[str], folder: str) -> DataFrame:
    """Write a table of failing ids for each filter below ``folder``; returns (id, filter).

    ``checked`` has an id and a boolean column per filter.
    """
    names = F.array_compact(F.array(*(F.when(F.col(name), F.lit(name)) for name in filters)))
    (checked.select("id", F.explode(names).alias("filter"))
     .write.partitionBy("filter").parquet(folder))
    return checked.sparkSession.read.schema("id bigint, filter string").parquet(folder)


def _removals(rows: DataFrame, failing: DataFrame, filters: Sequence[str]) -> Iterator[DataFrame]:
    """``rows`` that each filter removes after each set of others, marked with both."""
    names = F.array(*map(F.lit, sorted(filters)))
    alive = rows.withColumn("before", F.lit(""))
    for _ in filters:
        ahead = alive.withColumn("filter", F.explode(names)).where("NOT contains(before, filter)")
        yield ahead.join(failing, ["id", "filter"], "left_semi")
        # a set grows in the order of its letters, so that it is met once
        alive = (ahead.where("filter > right(before, 1)").join(failing, ["id", "filter"], "left_anti")
                 .withColumn("before", F.concat("before", "filter")).drop("filter"))


def audit_orders(checked: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters``.

    ``filters`` are boolean columns of ``checked`` with names of one letter; part,
    good and toxic describe its rows.
    Returns per part, filter_order and step (from 1): kept (rows left after the
    step), removed, redundant (rows that fail the filter but went earlier),
    unique_fails (rows that fail no other filter), good_lost and toxic_lost (of the
    removed), and shapley (what the filter removes, summed over all orders). An
    empty table has no parts and so no rows.
    """
    spark = checked.sparkSession
    rows = checked.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    failing = store_failures(rows, filters, work_path(spark, f"failing-{unique_suffix()}"))
    n_fails = reduce(add, (F.col(name).cast("int") for name in filters))
    marks = ["part", "good", "toxic"]
    contested = rows.where(n_fails > 1).select("id", *marks)
    # a row with one failure falls to its filter after every set of the others
    sets = [F.struct(F.lit(name).alias("filter"), F.lit("".join(before)).alias("before"))
            for name in filters for size in range(len(filters))
            for before in combinations(sorted(set(filters) - {name}), size)]
    alone = F.coalesce(*(F.when(F.col(name), F.lit(name)) for name in filters))
    single = (rows.where(n_fails == 1).groupBy(*marks, alone.alias("only")).agg(
        F.count("*").alias("n")).select("*", F.inline(F.array(*sets))).where("only = filter"))
    counted = [*marks, "before", "filter", "n"]
    removed = (reduce(DataFrame.union, (part.withColumn("n", F.lit(1)).select(counted) for part in
                                        _removals(contested, failing, filters)), single.select(counted))
               .groupBy("part", "before", "filter")
               .agg(F.sum("n").alias("removed"),
                    F.sum(F.expr("if(good, n, 0)")).alias("good_lost"),
                    F.sum(F.expr("if(toxic, n, 0)")).alias("toxic_lost")))
    parts = rows.groupBy("part").agg(F.count("*").alias("total"))
    steps = ", ".join(f"('{''.join(order)}', {at + 1}, '{name}', '{''.join(sorted(order[:at]))}')"
                      for order in permutations(filters) for at, name in enumerate(order))
    by_filter = Window.partitionBy("part", "filter")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")

    def removed_at(step: int) -> F.Column:
        return F.max(F.when(F.col("step") == step, F.col("removed"))).over(by_filter)

    return (parts.selectExpr("*", f"inline(array({steps})) AS (filter_order, step, filter, before)")
            .join(removed, ["part", "before", "filter"], "left")
            .fillna(0, ["removed", "good_lost", "toxic_lost"])
            .select("part", "filter_order", "step",
                    (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
                    (removed_at(1) - F.col("removed")).alias("redundant"),
                    removed_at(len(filters)).alias("unique_fails"), "good_lost", "toxic_lost",
                    F.sum("removed").over(by_filter).alias("shapley")))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of the five text filters over all documents, per source and order."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet")
                    for name in ("documents", "labels"))
    return audit_orders(check_texts(docs, labels), list(TEXT_FILTERS))
