from pathlib import Path
from tempfile import gettempdir
from threading import Event
from types import SimpleNamespace

import pytest

from castmart.runtime.folders import Folder, ManagedFolder
from castmart.runtime.scratch import create_scratch_folder, pin, scratch_scope
from castmart.runtime.threads import run_concurrently


def test_scratch_scope_removes_only_its_own_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = pin(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(spark, lambda: pin(outer_df), lambda: pin(outer_df))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_claim_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder.claim(Folder(spark, str(tmp_path)))


def test_file_is_overwritten_on_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./in", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://test/in/notes")
    for text in ("old", "new"):
        folder.commit_note("note", text)
    assert (folder.children("*"), folder.read_note("note")) == (["note"], "new")


def test_local_session_without_checkpoint_dir_uses_temp_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert create_scratch_folder(session, "test").path.startswith(
        f"file://{gettempdir()}/castmart-"
    )


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_threads_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        owners = run_concurrently(
            spark, *[lambda: context.getLocalProperty("owner")] * 2
        )
    finally:
        context.setLocalProperty("owner", None)
    assert owners == ["nightly", "nightly"]


def test_failure_is_raised_only_after_other_jobs_finish(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise OSError

    def finish_after_failure():
        failed.wait()
        spark.range(1).count()
        finished.set()

    with pytest.raises(OSError):
        run_concurrently(spark, fail, finish_after_failure)
    assert finished.is_set()
