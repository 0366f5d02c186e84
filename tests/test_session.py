import warnings
from types import SimpleNamespace

import pytest

from tillhouse.session import SETTINGS, warn_if_skew_undetectable

LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
}


def test_warns_on_high_partition_count_without_accurate_skewed_block_sizes():
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        warn_if_skew_undetectable(SimpleNamespace(conf=LARGE_CLUSTER_CONF))


def test_recommended_settings_raise_no_warning():
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        warn_if_skew_undetectable(
            SimpleNamespace(conf={**LARGE_CLUSTER_CONF, **SETTINGS})
        )
