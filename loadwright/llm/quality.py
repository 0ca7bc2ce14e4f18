"""Rule-based quality filter, evaluated as a short-circuit cascade.

Each rule is a condition on a text's measures that marks it as poor. A text is
rejected by the first rule that holds, and the rules after it are not evaluated.
What a rule costs and how much it rejects are estimated on a sample; rules then
run in order of rejections per second. The order changes the cost, never the
verdict. Everything is a Spark SQL expression on the text column.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Rows on which costs and rejections are estimated; they only set the order.
SAMPLE_ROWS = 1000

Measure = Callable[[Column], Column]


def let(value: Column, body: Measure) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def n_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters (code points) in words."""
    return F.char_length(F.array_join(split_words(text), "")).cast("long")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long")


def n_capitals(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\p{Lu}")).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: line.rlike(r"[^ \t-\r]"))


def n_lines(text: Column) -> Column:
    """Lines with a word."""
    return F.size(_lines(text)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
               ).cast("long")


def n_repeat_words(text: Column, size: int = 3) -> Column:
    """Words inside runs of ``size`` words that the text holds twice or more.

    Each run's hash and position share one long, so equal runs are neighbours
    after a plain sort; neighbours count only if their full hashes agree.
    """
    def repeated(grams: Column) -> Column:
        bits = F.ceil(F.log2(F.size(grams) + F.lit(1))).cast("int")
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        keys = F.sort_array(F.transform(
            grams, lambda gram, i: gram.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))

        def positions(sorted_keys: Column) -> Column:
            def same(key: Column, other: Column) -> Column:
                return ((key.bitwiseXOR(other) <= low) & (key.bitwiseXOR(other) >= 0)
                        & (F.get(grams, key.bitwiseAND(low).cast("int"))
                           == F.get(grams, other.bitwiseAND(low).cast("int"))))
            return F.filter(sorted_keys, lambda key, i: F.coalesce(
                same(key, F.get(sorted_keys, i - 1)), F.lit(False)) | F.coalesce(
                same(key, F.get(sorted_keys, i + 1)), F.lit(False)))

        starts = F.sort_array(F.transform(let(keys, positions), lambda key: key.bitwiseAND(low)))
        covered = F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
            lambda seen, at: F.struct(
                (at + size).alias("end"),
                (seen["n"] + at + size - F.greatest(seen["end"], at)).alias("n")))
        return covered["n"]

    def grams(words: Column) -> Column:
        runs = F.transform(words, lambda word, i: F.xxhash64(
            word, *(F.get(words, i + step) for step in range(1, size))))
        return F.slice(runs, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))

    return let(let(split_words(text), grams), repeated)


@dataclass(frozen=True)
class Rule:
    """``fails`` tells from the measures, in their order, that a text is poor."""

    name: str
    measures: tuple[Measure, ...]
    fails: Callable[..., Column]

    def on(self, text: Column) -> Column:
        return self.fails(*(measure(text) for measure in self.measures))


TOO_SHORT = Rule("too_short", (n_words,), lambda n: n < 50)
REPETITIVE = Rule("repetitive", (n_repeat_words, n_words), lambda r, n: 100 * r > 50 * n)
BASE_RULES = (TOO_SHORT, REPETITIVE)
MORE_RULES = (
    Rule("symbols", (n_symbols, n_words), lambda s, n: 10 * s > n),
    Rule("shouting", (n_capitals, word_chars), lambda c, n: 10 * c > 3 * n),
    Rule("duplicate_lines", (n_dup_lines, n_lines), lambda d, n: 2 * d > n),
    Rule("word_length", (word_chars, n_words), lambda c, n: (c < 2 * n) | (c > 15 * n)),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS
                ) -> list[Rule]:
    """``rules`` by rejections per second on ``sample_rows`` rows, best first."""
    sample = docs.select("text").limit(sample_rows).cache()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            test, times = sample.agg(F.count_if(rule.on(F.col("text")))), []
            for _ in range(2):  # the first run also compiles the rule
                start = time.perf_counter()
                rejected = test.first()[0]
                times.append(time.perf_counter() - start)
            gain[rule] = rejected / min(times)
    finally:
        sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def rejected_by(text: Column, rules: list[Rule]) -> Column:
    """Name of the first rule that holds, NULL if none; later ones don't run."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.on(text), F.lit(rule.name)).otherwise(verdict)
    return verdict


def filter_documents(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
                     ) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, columns unchanged.

    A NULL or empty text has no words and is rejected as too short. Repeated
    rows get equal verdicts; an empty table stays empty.
    """
    return docs.where(rejected_by(docs["text"], order_rules(docs, rules)).isNull())


def measure_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of ``docs``, with its doc_id.

    ``base_failed`` tells that a base rule holds; only other texts go through
    the cascade of further rules. A NULL text counts as one without words.
    """
    text = docs["text"]
    base = docs.select(
        "doc_id", "text", n_words(text).alias("n_words"), word_chars(text).alias("word_chars"),
        n_symbols(text).alias("n_symbols"), n_dup_lines(text).alias("n_dup_lines"),
        n_repeat_words(text).alias("n_repeat_words"))
    failed = (TOO_SHORT.fails(F.col("n_words"))
              | REPETITIVE.fails(F.col("n_repeat_words"), F.col("n_words")))
    further = rejected_by(F.col("text"), order_rules(docs, MORE_RULES))
    return (base.withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(further.isNull()))
            .drop("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
