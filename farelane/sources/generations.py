"""Reset all streaming output atomically, without deleting data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from farelane.sources.files import Files


class GenerationManager:
    """Track the directory holding live tables and checkpoints, initially the warehouse root.

    They must stay consistent, so a single pointer file switches both to a new directory.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self._files = Files(spark)
        self._warehouse_dir = warehouse_dir
        self._notes = f"{warehouse_dir}/generations"

    def current_folder(self) -> str:
        pointer = self._files.newest_json(self._notes)
        return (
            f"{self._warehouse_dir}/{pointer['folder']}"
            if pointer
            else self._warehouse_dir
        )

    def new_folder(self) -> str:
        return f"{self._warehouse_dir}/live-{uuid.uuid4().hex[:12]}"

    def switch_to(self, generation_dir: str) -> None:
        """Make a directory returned by `new_folder` the current generation."""
        version = len(self._files.glob(f"{self._notes}/*.json")) + 1
        pointer = {"folder": generation_dir.rpartition("/")[2]}
        self._files.write_json(f"{self._notes}/{version:08d}.json", pointer)
