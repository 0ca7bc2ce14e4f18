"""Net Promoter Score expressions.

Two formulas are in use and they are not equivalent:

* *answered* NPS: (scores 9 or 10 minus scores below 7) divided by the number
  of non-NULL scores. Scores above 10 only grow the denominator, negative
  scores are detractors, and a group without any score gives NULL.
* *all-rows* NPS: each score of 9 or more votes +1, each score of 6 or less
  votes -1, other scores and NULL do not vote; the vote sum is divided by the
  number of rows. A group where nobody votes gives NULL.

Both are unrounded fractions in [-1, 1]. All helpers are plain column
expressions, so aggregations using them run as partial (map-side) plus final
hash aggregates inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_promoter(score: Column) -> Column:
    return score.between(9, 10)


def is_passive(score: Column) -> Column:
    return score.between(7, 8)


def is_detractor(score: Column) -> Column:
    return score < 7


def vote(score: Column) -> Column:
    """+1, -1 or NULL: the vote of one row under the all-rows formula."""
    return F.when(score >= 9, F.lit(1)).when(score <= 6, F.lit(-1))


def answered_counts(score: Column, prefix: str = "") -> list[Column]:
    """Aggregates ``answered``, ``promoters``, ``detractors`` for one group."""
    return [
        F.count(score).alias(f"{prefix}answered"),
        F.count_if(is_promoter(score)).alias(f"{prefix}promoters"),
        F.count_if(is_detractor(score)).alias(f"{prefix}detractors"),
    ]


def nps_from_counts(promoters: Column, detractors: Column,
                    answered: Column) -> Column:
    """(promoters - detractors) / answered as a double; NULL when answered is 0."""
    return F.try_divide((promoters - detractors).cast("double"),
                        answered.cast("double"))


def nps_answered(score: Column) -> Column:
    """Aggregate: answered NPS of the group."""
    return nps_from_counts(F.count_if(is_promoter(score)),
                           F.count_if(is_detractor(score)), F.count(score))


def nps_all_rows(score: Column) -> Column:
    """Aggregate: all-rows NPS of the group."""
    return F.sum(vote(score)).cast("double") / F.count(F.lit(1)).cast("double")


def score_category(score: Column) -> Column:
    """'promoter', 'passive', 'detractor', 'off_scale' or NULL."""
    return (F.when(is_promoter(score), "promoter")
            .when(is_passive(score), "passive")
            .when(is_detractor(score), "detractor")
            .when(score > 10, "off_scale"))
