from loadwright.session import scale_conf


def test_scale_conf_sizes_partitions_to_the_input():
    tb = 1 << 40
    conf = scale_conf(100 * tb, executor_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * tb // (256 << 20)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    small = scale_conf(10 << 20, executor_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
