"""Session helpers: package defaults and the checkpoint folder."""

from __future__ import annotations

from ordertrail.session import checkpoint_root, ensure_checkpoint_dir, new_run_dir


def test_defaults_are_applied(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"


def test_checkpoint_folder_is_known_and_runs_get_fresh_folders(spark):
    root = ensure_checkpoint_dir(spark)
    assert root and checkpoint_root(spark) == root
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/"))
