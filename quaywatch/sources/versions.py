"""Transaction log that tracks which data folders are current.

Data is never modified in place. Spark writes to a new folder, then a small numbered manifest commits the list of
active folders. A run that stops before writing its manifest leaves no changes visible to readers.
"""

import json

from pyspark.sql import SparkSession

from quaywatch.sources.filesystem import Folder, join_path, escape_glob_path

_VERSIONS_DIR = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another run committed a conflicting change first. This run committed nothing, so it is safe to retry."""


def get_version_files_glob(root: str) -> str:
    """Return a glob matching the version files under ``root``. Each commit adds one file."""
    return join_path(escape_glob_path(root), _VERSIONS_DIR, "*.json")


class Versions:
    """A log of numbered JSON manifests in ``<root>/_versions``. ``current`` holds the latest one."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._folder = Folder(spark, join_path(root, _VERSIONS_DIR))
        self._number = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        step = 1
        while step:
            if self._folder.has(f"{self._number + step}.json"):
                self._number, step = self._number + step, step * 2
            else:
                step //= 2
        self.current: dict = (
            json.loads(self._folder.read_text(f"{self._number}.json"))
            if self._number
            else {}
        )

    def publish(self, changes: dict) -> None:
        """Commit a new manifest with ``changes`` applied. Concurrent changes to different entries do not conflict."""
        base_entries = {name: self.current.get(name) for name in changes}
        while not self._folder.create_atomically(
            f"{self._number + 1}.json", json.dumps(self.current | changes)
        ):
            self.refresh()
            if conflicts := [
                name
                for name, entry in base_entries.items()
                if self.current.get(name) != entry
            ]:
                raise ConcurrentWriteError(
                    f"another run changed {conflicts} in {self._root}"
                )
        self._number += 1
        self.current = self.current | changes
