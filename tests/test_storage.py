"""Scratch folders come from the session's checkpoint setting and are new
for every run."""

from __future__ import annotations

import os

from tillroll.sources.storage import fresh_dir, shared_dir


def test_fresh_dirs_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    root = base[len("file:"):] if base.startswith("file:") else base
    assert a.startswith(root) and b.startswith(root)
    assert not os.path.exists(a) and not os.path.exists(b)
