"""Mix sources to target sizes by repeating and sampling whole documents.

Every document has an expected number of copies. Its whole part is certain; for
the rest one more copy is drawn by Pareto order sampling: documents are ranked by
the odds of a random number divided by the odds of their inclusion, and the first
ones in this order are taken until the source has its words. Random numbers come
from ids and texts, so reruns agree.

No source is sorted as a whole. Words are summed over fixed ranges of the rank,
and only documents in the range where a source reaches its target are compared
with each other. Documents so long that one could miss the target (each over half
a percent of its source, so fewer than 200) are drawn first, and the others fill
what these leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.session import checkpoint_root

MAX_COPIES = 3
#: Weights of the sources in code-point order, repeated.
SOURCE_WEIGHTS = (1, 2, 3)
#: A document with a larger share of its source's words is drawn first.
LONG_SHARE = 0.005
#: Ranges into which the ranks of a source are cut.
RANGES = 4096
#: A source's documents meet its figures in so many places.
PLACES = 128


def weigh_sources(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``share_weight`` to one row per source: ``weights`` in code-point order, NULL last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("share_weight", F.array(*map(F.lit, weights))[nth % len(weights)])


def share_out(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to sources with source_size and share_weight.

    The targets add up to all sizes and are in proportion to the weights, except
    that none is above ``max_copies`` times its source; the others share the rest.
    """
    top = F.col("source_size") * max_copies
    level, before = 0.0, None
    while level != before:
        before = level
        full = top <= F.col("share_weight") * before
        total, filled, weight = sizes.agg(
            F.sum("source_size"), F.sum(F.when(full, top)),
            F.sum(F.when(~full, F.col("share_weight")))).first()
        if weight:
            level = max(before, ((total or 0) - (filled or 0)) / weight)
    return sizes.withColumn("target", F.least(top, F.col("share_weight") * level).cast("double"))


def draw(docs: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``copies``, the number of times that the mix takes each document.

    ``docs`` has source, size, a positive ``favour`` and a random number ``chance``
    between 0 and 1; ``targets`` has source and target. A document's expected copies
    grow with its favour; sizes count against the target. Documents of size 0 are
    not taken. Documents of equal source and chance are taken together.
    """
    size, over = F.col("size"), Window.partitionBy("source")
    weighed = docs.groupBy("source").agg(
        F.sum((size * F.col("favour")).cast("decimal(38,6)")).cast("double").alias("_favoured"),
        F.sum("size").alias("_words"))
    plan = _matched(targets, weighed).select("source", "target", "_favoured", "_words")
    expected = F.col("target") * F.col("favour") / F.nullif("_favoured", F.lit(0))
    odds = F.col("chance") * (1 - F.col("_part"))
    ranked = (_informed(docs, plan)
              .withColumn("_expected", F.coalesce(F.least(expected, F.lit(max_copies)), F.lit(0)))
              .withColumn("_whole", F.floor("_expected"))
              .withColumn("_part", F.col("_expected") - F.col("_whole"))
              # odds of the chance over odds of the part, brought between 0 and 1
              .withColumn("_rank", F.when((size > 0) & (F.col("_whole") < max_copies),
                                          odds / (odds + F.col("_part") * (1 - F.col("chance")))))
              .withColumn("_long", size > F.col("_words") * LONG_SHARE))
    free = F.col("_rank").isNotNull()
    drawn = F.struct(F.col("_rank").alias("rank"), size.cast("double").alias("size"))
    by_source = ranked.groupBy("source").agg(
        (F.max("target") - F.sum(size * F.col("_whole"))).alias("_rest"),
        F.sum(F.when(free & F.col("_long"), size * F.col("_part")).cast("decimal(38,6)"))
        .cast("double").alias("_due"),
        F.sum(F.when(free & ~F.col("_long"), size)).alias("_short"),
        F.sort_array(F.collect_list(F.when(free & F.col("_long"), drawn))).alias("_longs"))
    # long documents: take those that fit into what is due, then any whose words leave
    # less that the others can't make up for
    miss = "greatest({0} - _rest, _rest - _short - {0}, 0D)".format
    first = (by_source.fillna(0, ["_due", "_short"])
             .withColumn("_aim", F.greatest(F.col("_rest") - F.col("_short"),
                                            F.least("_rest", "_due")))
             .withColumn("_taken", F.expr(f"""aggregate(
                 concat(transform(_longs, x -> struct(x.rank, x.size, false AS again)),
                        transform(_longs, x -> struct(x.rank, x.size, true AS again))),
                 struct(0D AS words, cast(array() AS array<double>) AS ranks),
                 (so_far, x) -> if(NOT array_contains(so_far.ranks, x.rank) AND if(x.again,
                                       {miss("(so_far.words + x.size)")} < {miss("so_far.words")},
                                       so_far.words + x.size <= _aim),
                                   struct(so_far.words + x.size AS words,
                                          array_append(so_far.ranks, x.rank) AS ranks),
                                   so_far))"""))
             .select("source", F.col("_taken.ranks").alias("_chosen"),
                     (F.col("_rest") - F.col("_taken.words")).alias("_left")))
    # the others: find the range of ranks in which the rest is reached, then the rank
    short = ranked.where(free & ~F.col("_long")).select(
        "source", "size", "chance", "_rank", F.floor(F.col("_rank") * RANGES).alias("_range"))
    upto = F.sum("_sum").over(over.orderBy("_range"))
    ranges = _matched(short.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
                      .withColumn("_upto", upto), first)
    reached = (ranges.where((F.col("_upto") > F.col("_left"))
                            & (F.col("_upto") - F.col("_sum") <= F.col("_left")))
               .select("source", "_left", F.col("_range").alias("_last"),
                       (F.col("_upto") - F.col("_sum")).alias("_below")))
    near = (_informed(short, reached).where("_range = _last")
            .groupBy("source", "_rank").agg(F.sum("size").alias("_sum"),
                                            F.max(F.col("_left") - F.col("_below")).alias("_gap"))
            .withColumn("_miss", F.abs(F.sum("_sum").over(over.orderBy("_rank")) - F.col("_gap")))
            .where("_miss < _gap").groupBy("source").agg(F.min_by("_rank", "_miss").alias("_cut")))
    cuts = _matched(_matched(first, reached.select("source", "_last")), near)
    # without a range that reaches the rest, all are taken or none
    taken = (F.when(F.col("_long"), F.array_contains("_chosen", F.col("_rank")))
             .when(F.col("_last").isNull(), F.col("_left") > 0)
             .otherwise((F.floor(F.col("_rank") * RANGES) < F.col("_last"))
                        | (F.col("_rank") <= F.coalesce("_cut", F.lit(-1)))))
    more = F.coalesce(taken & free, F.lit(False)).cast("long")
    return (_informed(ranked, cuts)
            .withColumn("copies", F.when(size > 0, F.col("_whole") + more).otherwise(0))
            .select(*docs.columns, "copies"))


def _matched(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Left join of small tables on the source, where NULL is a source too."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _informed(docs: DataFrame, by_source: DataFrame) -> DataFrame:
    """Left join of documents on the source; a large source is dealt out by chance."""
    other = (by_source.withColumnRenamed("source", "_source")
             .withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1)))))
    place = F.floor(F.col("chance") * PLACES).cast("int")
    return (docs.join(other, F.col("source").eqNullSafe(F.col("_source"))
                      & (place == F.col("_place")), "left").drop("_source", "_place"))


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES,
        favour: str = "1", seed: int = 0) -> DataFrame:
    """Choose how often each document enters a mix as large as all ``docs`` together.

    ``docs`` has doc_id, text and source; a text's size is its number of words, 0
    for NULL. ``favour`` is a SQL expression over ``docs``: a document with twice the
    value of another of its source is expected twice as often. Returns doc_id,
    source, size, source_size, target (of the source), copies and taken, the words
    that the mix takes of the document. Rows that repeat an id, text and source are
    taken together. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    random = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12)
    measured = docs.select(
        "doc_id", "source", F.coalesce(F.size(words), F.lit(0)).cast("long").alias("size"),
        F.expr(favour).cast("double").alias("favour"),
        ((random + 0.5) / (1 << 52)).alias("chance")).checkpoint()
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = share_out(weigh_sources(sizes, weights).checkpoint(), max_copies)
    return (_informed(draw(measured, targets, max_copies), targets)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
