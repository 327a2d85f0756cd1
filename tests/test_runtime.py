"""Tests for checkpoint directories, config overrides and cleanup of intermediate tables."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from skyledger.runtime import (
    CHECKPOINT_DIR_SETTING,
    SHUFFLE_PARTITIONS,
    setting,
    configure_checkpoint_dir,
    without_working_tables,
    materialize_to_parquet,
)
from skyledger.sources import files
from tests.builders import values


def make_fake_session(master, settings):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {CHECKPOINT_DIR_SETTING: "/shared/work"})
    assert configure_checkpoint_dir(session) == "/shared/work"
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/work")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        configure_checkpoint_dir(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    "name", [SHUFFLE_PARTITIONS, "spark.sql.files.minPartitionNum"]
)
def test_setting_is_restored_after_exception(spark, name):
    original_value = spark.conf.get(name, None)
    with pytest.raises(ZeroDivisionError), setting(spark, name, 3):
        assert spark.conf.get(name) == "3"
        raise ZeroDivisionError
    assert spark.conf.get(name, None) == original_value


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    intermediate_files = []

    @without_working_tables
    def double_ids(df):
        intermediate_df = materialize_to_parquet(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    input_df = materialize_to_parquet(spark.range(3))
    assert values(double_ids(input_df), "id") == [0, 2, 4]
    assert values(input_df, "id") == [0, 1, 2]
    assert intermediate_files and not any(
        files.exists(spark, file) for file in intermediate_files
    )
