"""Commit staged files as a survey's current edition, from an executor task or the driver."""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from rollbook.shipping import register_module_by_value
from rollbook.task_storage import STORAGE_FAILURES, TaskFileSystem

register_module_by_value(__name__)

INDEX_FILE = "current.json"

# Characters that allow path traversal, are unsafe in file names, or mark a path as hidden.
_UNSAFE_PATH_PATTERN = re.compile(r"[/\\:%\x00-\x1f]|^[._]")


def folder_name(survey_id: str) -> str:
    """Convert a survey ID to a folder name, percent-encoding any unsafe characters."""
    return _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", survey_id)


def read_index(fs, root: str, survey_id: str) -> dict[str, str]:
    """Read a survey's index, which maps current file names to paths relative to ``root``."""
    path = f"{root}/{folder_name(survey_id)}/{INDEX_FILE}"
    return json.loads(fs.first_line(path)) if fs.exists(path) else {}


@dataclass(frozen=True)
class Publication:
    """An edition to commit: its ``name`` and ``staged`` folders, relative to the output folder.

    Each staged file is the single part file in ``survey=<MD5 of the id>/file=<name>``. If ``only``
    is set, a survey's files that are not listed in it remain current.
    """

    name: str
    staged: tuple[str, ...]
    only: tuple[str, ...] = ()

    def place(self, fs, root: str, survey_id: str) -> None:
        """Move a survey's staged files into its edition folder, then replace its index.

        This is idempotent: the index is built from the edition folder's contents, so a retry
        completes a partial attempt. ``fs`` is a ``FileSystem`` or a ``TaskFileSystem``.
        """
        digest = hashlib.md5(survey_id.encode(), usedforsecurity=False).hexdigest()
        survey_dir = folder_name(survey_id)
        edition_dir = f"{survey_dir}/{self.name}"
        staged_files = {
            path.split("/")[-2].removeprefix("file="): path
            for folder in self.staged
            for path in fs.paths_below(f"{root}/{folder}/survey={digest}")
        }
        if staged_files:
            fs.make_folder(f"{root}/{edition_dir}")
        for name, path in sorted(staged_files.items()):
            fs.move(path, f"{root}/{edition_dir}/{name}")

        old_index = read_index(fs, root, survey_id)
        index = {
            name: old_index[name]
            for name in old_index
            if self.only and name not in self.only
        }
        for path in sorted(fs.paths_below(f"{root}/{edition_dir}")):
            name = path.rpartition("/")[2]
            index[name] = f"{edition_dir}/{name}"
        if index != old_index:
            fs.write_text(
                f"{root}/{survey_dir}/_{self.name}.json", json.dumps(index) + "\n"
            )
            fs.move(
                f"{root}/{survey_dir}/_{self.name}.json",
                f"{root}/{survey_dir}/{INDEX_FILE}",
            )

    def place_in_task(
        self, root_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Commit the surveys in each Arrow batch and yield the rows of those that failed."""
        try:
            fs = TaskFileSystem(root_uri)
            staging_visible = all(
                fs.exists(f"{fs.root}/{folder}") for folder in self.staged
            )
        except STORAGE_FAILURES:
            staging_visible = False

        def commit_fails(survey_id: str) -> bool:
            try:
                self.place(fs, fs.root, survey_id)
            except STORAGE_FAILURES:
                return True
            return False

        for batch in batches:
            failure_mask = [
                not staging_visible or commit_fails(survey_id)
                for survey_id in batch["survey_id"].to_pylist()
            ]
            yield batch.filter(pa.array(failure_mask, pa.bool_()))
