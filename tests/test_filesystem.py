"""Tests for the filesystem operations used to publish output."""

from types import SimpleNamespace

import pytest

from rollbook.filesystem import FileSystem
from rollbook.session import overridden


@pytest.mark.parametrize("rename_overwrites", [True, False])
def test_move_overwrites_existing_file(spark, tmp_path, rename_overwrites):
    fs = FileSystem(spark, str(tmp_path))
    fs.write_text(f"{tmp_path}/final", "old")
    fs.write_text(f"{tmp_path}/staged", "né")
    if not rename_overwrites:
        # Simulate HDFS, where a plain rename fails if the destination file exists.
        fs._store = SimpleNamespace(rename=lambda *_: False, getUri=fs._store.getUri)
    fs.move(f"{tmp_path}/staged", f"{tmp_path}/final")
    assert {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()} == {
        "final": "né"
    }


def test_staging_cleans_up_only_its_own_folder_on_error(spark, tmp_path):
    (tmp_path / "_staging-of-another-run").mkdir()
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(RuntimeError), fs.staging_folder(str(tmp_path)) as staging_dir:
        fs.write_text(f"{staging_dir}/part", "unfinished")
        raise RuntimeError
    assert [path.name for path in tmp_path.iterdir()] == ["_staging-of-another-run"]


def test_overridden_settings_are_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    with overridden(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert {name: spark.conf.get(name, None) for name in overrides} == original_conf
