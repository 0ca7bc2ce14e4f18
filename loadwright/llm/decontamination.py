"""Find benchmark passages in training documents, changed words included.

Fixed masks pick some positions of a short window and ignore the rest, so a
window with changed words still gives the hash of the unchanged one. Hashes of
documents and benchmark items are joined; at each hit the item is laid over the
document and the equal words are counted. Where words or lines are missing or
added, the rest of an item stands at another offset, so offsets nearby count
together; a long part of an item is enough as well. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.quality import let

#: Positions that count in a window of eight words. Wherever the changed words are,
#: a window stays whole if all words of an item of 8 are equal, 92 % of an item of
#: 9 or more, or 82 % of one of 20 or more; with more changes some items are missed.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 4, 7))
SPAN = 8
#: Share of an item's words that must stand in the document.
SHARE = 0.6
#: So many words of an item in a row, one of them changed, are a passage by themselves.
PART = 13
#: Benchmark hashes are broadcast up to this number, and shuffled beyond it.
BROADCAST_HASHES = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _seeds(hashes: Column, mask: tuple[int, ...], span: int) -> Column:
    """(at, seed) of each window of ``span`` words, looking at ``mask`` only."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - span + 1, F.lit(0)))
    return F.transform(starts, lambda first, at: F.struct(at.alias("at"), F.xxhash64(
        F.lit(span), *(F.get(hashes, at + step) for step in mask)).alias("seed")))


def _masked(hashes: Column) -> Column:
    return F.concat(*(_seeds(hashes, mask, SPAN) for mask in MASKS))


def _whole(hashes: Column, length: int) -> Column:
    return _seeds(hashes, tuple(range(length)), length)


def _possible(words: Column, length: int) -> Column:
    """The words among which items of ``length`` are looked up: single ones only if alone."""
    return words if length > 1 else F.slice(words, 1, F.when(F.size(words) == 1, 1).otherwise(0))


def _item_seeds(item: Column, short: list[int]) -> Column:
    """Seeds of an item; one that is too short for the masks is a window itself."""
    seeds = F.when(F.size(item) >= SPAN, _masked(item))
    for length in short:
        seeds = seeds.when(F.size(item) == length, _whole(item, length))
    return seeds


def _stands(words: Column, found: Column, start: Column, at: Column) -> Column:
    """Whether word ``at`` of the item stands in the document if the item begins at ``start``."""
    return F.coalesce(F.get(words, start + at) == F.get(found["item"], at), F.lit(False))


def _best(words: Column, found: Column) -> Column:
    """(matched, start) of the offset at which most words of the item stand."""
    return F.array_max(F.transform(found["starts"], lambda start: F.struct(
        F.size(F.filter(found["item"], lambda _, at: _stands(words, found, start, at)))
        .alias("matched"), start.alias("start"))))


def _joined(words: Column, found: Column) -> Column:
    """How many words of the item stand at any offset nearby, next to another that does."""
    return F.size(F.filter(found["item"], lambda _, at: F.exists(
        found["nearby"], lambda start: _stands(words, found, start, at)
        & (_stands(words, found, start, at - 1) | _stands(words, found, start, at + 1)))))


def _has_part(words: Column, found: Column) -> Column:
    """Whether PART words of the item stand in a row, at most one of them changed."""
    part = "|".join("1" * at + "." + "1" * (PART - 1 - at) for at in range(PART))
    return F.exists(found["starts"], lambda start: F.array_join(F.transform(
        found["item"], lambda _, at: F.when(_stands(words, found, start, at), "1").otherwise("0")),
        "").rlike(part))


def find_passages(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Add ``passages`` to ``docs``: (item_id, start, matched, item_words) found in each text.

    An item is found where at least ``share`` of its words stand in the text, in
    place or in parts at most an item's length out of place, or where PART words
    in a row do, one of them changed. ``start`` is the word at which the item
    begins by its largest part there (negative if the text starts within it).
    With many changed words this depends on where they are: see MASKS. NULL and empty texts and items match nothing.
    Rows with equal or NULL doc_id are judged by their own texts, and so are items
    with equal or NULL item_id. An item of one word, such as "yes", is found only where
    it is the whole text. Empty tables give no passages. Other columns are kept, but for
    an older ``passages``, which is replaced.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "item"))
    short = [r[0] for r in items.where(F.size("item").between(1, SPAN - 1))
             .select(F.size("item")).distinct().collect()]
    # hashes travel without the words of their items
    seeds = (items.select("item_key", F.size("item").alias("length"),
                          F.explode(_item_seeds(F.col("item"), short)).alias("s"))
             .select("item_key", "length", F.col("s.at").alias("item_at"), "s.seed"))
    if seeds.count() <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    windows = docs.select("doc_id", F.explode(let(word_hashes(F.col("text")), lambda words: F.concat(
        _masked(words), *(_whole(_possible(words, length), length) for length in short)))).alias("w"))
    found = (windows.select("doc_id", "w.at", "w.seed")
             .join(seeds, "seed")
             .select("doc_id", "item_key", "length", (F.col("at") - F.col("item_at")).alias("start"))
             .distinct())
    # offsets are gathered in regions of an item's length; each sees those of both neighbours
    own = F.floor(F.col("start") / F.col("length"))
    found = (found.select("*", own.alias("own"), F.explode(F.array(own - 1, own, own + 1)).alias("region"))
             .groupBy("doc_id", "item_key", "region")
             .agg(F.collect_list("start").alias("nearby"),
                  F.collect_list(F.when(F.col("own") == F.col("region"), F.col("start"))).alias("starts"))
             .where(F.size("starts") > 0)
             .join(items, "item_key")
             .groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.collect_list(F.struct("item_id", "item", "starts", "nearby")).alias("_candidates")))

    def judge(words: Column, c: Column) -> Column:
        return let(_best(words, c), lambda best: F.struct(
            c["item_id"].alias("item_id"), best["start"].alias("start"),
            F.when(F.size(c["nearby"]) > 1, F.greatest(best["matched"], _joined(words, c)))
            .otherwise(best["matched"]).alias("matched"),
            F.size(c["item"]).alias("item_words"), _has_part(words, c).alias("part")))

    verified = let(word_hashes(F.col("text")), lambda words: F.transform(F.filter(
        F.transform("_candidates", lambda c: judge(words, c)),
        lambda p: (p["matched"] >= share * p["item_words"]) | p["part"]),
        lambda p: p.dropFields("part")))
    none = F.array().cast("array<struct<item_id:bigint,start:int,matched:int,item_words:int>>")
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
            .select(*(docs[c] for c in docs.columns if c != "passages"), F.when(F.col("_candidates").isNotNull(), verified)
                    .otherwise(none).alias("passages")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, columns unchanged."""
    own = docs.withColumnRenamed("passages", "_own_passages")
    return (find_passages(own, benchmark).where(F.size("passages") == 0).drop("passages")
            .withColumnRenamed("_own_passages", "passages"))


def leaked_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: doc_id, item_id, place and overlap."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return (find_passages(docs, benchmark).select("doc_id", F.explode("passages").alias("p"))
            .select("doc_id", "p.*"))
