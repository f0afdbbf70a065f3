"""Model registry that tracks the active zones, price rules and fare model."""

from __future__ import annotations

import threading
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from farelane.sources.changes import notify_subscribers
from farelane.sources.files import Files


@dataclass(frozen=True)
class Release:
    """Folders for a consistent set of models; a folder is None until its model is built."""

    version: int = 0
    zones: str | None = None
    price_rules: str | None = None
    fare_model: str | None = None

    def folders(self) -> dict[str, str | None]:
        """Return the folders keyed by model name, as accepted by `ModelRegistry.publish`."""
        return {
            name: folder for name, folder in asdict(self).items() if name != "version"
        }


class ModelRegistry:
    """Stores versioned model releases for a single writer application and multiple readers.

    Each model is written to a new folder before a release references it. Readers never see a
    partial write, and replacing a model doesn't break queries or streams still using the old one.
    """

    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._files = Files(spark)

    def current(self) -> Release:
        """Return the latest fully written release."""
        return Release(**self._files.newest_json(f"{self.path}/releases") or {})

    def new_folder(self, model_name: str) -> str:
        """Return a unique model folder path, fully qualified so that later jobs can resolve it."""
        return self._files.qualified(
            f"{self.path}/{model_name}/{uuid.uuid4().hex[:12]}"
        )

    def publish(self, **folders: str | None) -> Release:
        """Atomically replace the given models, leaving the others unchanged."""
        with self._publishing:
            previous = self.current()
            release = replace(previous, version=previous.version + 1, **folders)
            manifest_path = f"{self.path}/releases/{release.version:08d}.json"
            self._files.write_json(manifest_path, asdict(release))
        notify_subscribers(self._files.qualified(self.path))
        return release
