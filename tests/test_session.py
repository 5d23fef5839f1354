"""Tests for checkpoint locations, staging cleanup and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from closebook.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    get_checkpoint_dir,
    staged,
    staging,
)


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={CHECKPOINT_DIR_KEY: "hdfs:///a/"}, sparkContext=context
            )
        )
        == "hdfs:///a"
    )


def test_staging_cleans_up_only_its_own_folder(spark):
    retained_folder = get_input_folder(staged(spark.range(3), "numbers"))
    with pytest.raises(InterruptedError), staging(
        spark.range(3), "numbers"
    ) as staged_df:
        temp_folder = get_input_folder(staged_df)
        raise InterruptedError
    assert retained_folder.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert retained_folder.exists() and not temp_folder.exists()


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
