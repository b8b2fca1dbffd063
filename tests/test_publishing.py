"""Tests for publishing new versions of a model that is in use."""

from __future__ import annotations

import shutil
from dataclasses import replace

import numpy as np
import pytest
from tonebridge.jobs.publishing import publish_chinese, publish_crosslingual
from tonebridge.models.affine import AffineMap
from tonebridge.models.classifier import InvalidModelError
from tonebridge.sources import model_store
from tonebridge.sources.model_store import (
    ModelVersions,
    load_classifier,
    load_map,
    save_classifier,
    save_map,
)


def test_versions_support_restore_and_copy_and_reject_conflicting_writes(
    spark, tmp_path
):
    path = str(tmp_path / "model")
    for dim in (2, 3):
        save_map(spark, AffineMap.identity(dim), path)
    stale_versions = ModelVersions(spark, path)
    model_store.restore_version(spark, path, 1)
    with pytest.raises(OSError, match="cannot rename"):
        stale_versions.release(2)
    with pytest.raises(InvalidModelError, match="has no version 3"):
        model_store.restore_version(spark, path, 3)
    copy_path = shutil.copytree(stale_versions.folder(2), tmp_path / "copy")
    assert load_map(spark, path).input_dim == 2 and np.array_equal(
        load_map(spark, str(copy_path)).weights, np.eye(3)
    )
