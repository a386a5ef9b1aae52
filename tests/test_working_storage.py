"""Tests for the intermediate files that jobs leave in working storage."""

from pathlib import Path

import pytest
from orderlens.session import SHUFFLE_CLEANUP_SETTING
from orderlens.sources.workspace import checkpointed
from tests.support import write_table


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that lists shuffle files created during the test that still exist."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    return lambda: list_shuffle_files() - initial_files


def test_checkpoint_removes_upstream_shuffle_files(spark, new_shuffle_files):
    checkpointed_df = checkpointed(spark.range(1000).repartition(3))
    assert len(checkpointed_df.collect()) == 1000 and not new_shuffle_files()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
