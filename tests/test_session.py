"""Session sizing follows the input size."""

from __future__ import annotations

from vaultline.session import MB, sized_conf


def test_shuffle_partitions_follow_input_size():
    small = sized_conf(10 * MB, total_cores=8)
    big = sized_conf(100 * 1024 * 1024 * MB, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 * 4
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * MB
