"""Results do not depend on how many shuffle partitions a job uses."""

import pytest

from loadwright.plans import forecast as FC
from loadwright.plans import nps as P
from loadwright.plans import sessions as S
from tests.helpers import assert_bags_equal

JOBS = [P.nps_current_responses, P.nps_rolling_7day, S.channel_transitions,
        S.channel_position_credit, S.user_channel_paths, FC.forecast_revisions]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, odd_dir, job):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(k) for k in keys]
    results = []
    try:
        spark.conf.set(keys[1], "false")
        for n in (1, 7, 61):
            spark.conf.set(keys[0], str(n))
            results.append([tuple(r) for r in job(spark, odd_dir).collect()])
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
    for other in results[1:]:
        assert_bags_equal(other, results[0], job.__name__)
