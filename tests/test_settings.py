"""Tests for session configuration, including settings that must be explicit on a cluster."""

from unittest.mock import Mock

import pytest

from triloom.plans.app_store.loads import DATABASE_URL_SETTING, get_configured_database
from triloom.scratch import get_shared_folder
from triloom.session import configured


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock SparkSession on a YARN cluster. The URLs in these tests are placeholders."""
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=spark_context)


def test_cluster_requires_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_shared_folder(session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_cluster_requires_database_url():
    session = mock_cluster_session({DATABASE_URL_SETTING: "jdbc:example:store"})
    assert get_configured_database(session).url == "jdbc:example:store"
    with pytest.raises(RuntimeError, match=DATABASE_URL_SETTING):
        get_configured_database(mock_cluster_session({}))


def test_temporary_settings_are_reverted_after_exception(spark):
    original_conf = spark.conf.getAll
    settings = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.raises(LookupError), configured(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
        raise LookupError
    assert spark.conf.getAll == original_conf
