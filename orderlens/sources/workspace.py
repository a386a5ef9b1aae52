"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import atexit
import logging
import re
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import OrderLensError
from orderlens.session import SHUFFLE_CLEANUP_SETTING
from orderlens.sources.files import join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)
_checkpoint_dir_lock = threading.Lock()
_plan_checkpoint_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    Only a local session, whose executors share one machine, may fall back to a temporary folder,
    which is removed on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_folder = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
        if not folder:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise OrderLensError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="orderlens-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not current_folder:
            sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for this run under the checkpoint folder."""
    return join_path(
        get_checkpoint_folder(spark), f"orderlens-{purpose}-{uuid.uuid4().hex}"
    )


def results_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """Return a deterministic path per application, purpose and source, so each run overwrites the last."""
    results_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{spark.sparkContext.applicationId}/{source}"
    )
    folder = join_path(
        get_checkpoint_folder(spark), f"orderlens-{purpose}-{results_id.hex}"
    )
    log.info("the %s results of %s go to %s", purpose, source, folder)
    return folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder and clean up its upstream shuffle files.

    Spark reads the cleanup setting when a DataFrame is created, so the original value is restored before execution.
    """
    get_checkpoint_folder(frame.sparkSession)
    conf = frame.sparkSession.conf
    with _plan_checkpoint_lock:
        original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            cleanup_enabled_df = frame.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
    return cleanup_enabled_df.checkpoint()
