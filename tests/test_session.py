"""Session helpers: the shared work folder comes from the session's setting."""

from __future__ import annotations

from delayscope.session import build_session, checkpoint_root, new_work_path


def test_work_paths_are_unique_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_an_existing_checkpoint_folder_is_kept(spark, scratch):
    before = checkpoint_root(spark)
    same = build_session(checkpoint_dir=f"{scratch}/other")
    assert checkpoint_root(same) == before
