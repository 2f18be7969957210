"""Tests that temporary Spark config overrides are restored."""

from contextlib import ExitStack

import pytest

from crowdside.session import switched_on

CONF_KEY = "spark.sql.cbo.enabled"


def test_conf_stays_enabled_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(switched_on(spark, CONF_KEY))
        second.enter_context(switched_on(spark, CONF_KEY))
        first.close()
        assert spark.conf.get(CONF_KEY) == "true"
    assert spark.conf.get(CONF_KEY) == "false"


def test_conf_is_restored_after_exception(spark):
    with pytest.raises(InterruptedError), switched_on(spark, CONF_KEY):
        raise InterruptedError
    assert spark.conf.get(CONF_KEY) == "false"
