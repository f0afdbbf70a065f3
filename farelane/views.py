"""Named serving views, published once to a warehouse and readable from any later session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.models.published import PublishedModels
from farelane.models.registry import ModelRegistry
from farelane.schemas import LIVE_RIDES_SCHEMA
from farelane.serving import (
    DASHBOARD_SCHEMA,
    build_dashboard_rows,
    get_or_build_serving_models,
)
from farelane.session import configure_session
from farelane.sources.changes import subscribe_to_changes
from farelane.sources.files import Files
from farelane.sources.inputs import open_input
from farelane.workspace import Workspace

DASHBOARD_VIEW = "ride_dashboard"


class ServingView:
    """A view definition in the warehouse that references a rides table and a model registry.

    It stores no rows and pins no model release, so it never needs to be republished.
    """

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, name: str = DASHBOARD_VIEW
    ):
        self.spark = configure_session(spark)
        self.name = name
        self._note = f"{str(warehouse_dir).rstrip('/')}/views/{name}.json"

    @classmethod
    def publish(
        cls, workspace: Workspace, name: str = DASHBOARD_VIEW, rides: str | None = None
    ) -> ServingView:
        """Create or replace a view over `rides`, a path or table name (default: `live_rides`)."""
        get_or_build_serving_models(workspace)
        files = Files(workspace.spark)
        rides = rides or str(workspace.input("live_rides"))
        sources = {
            "rides": files.qualified(rides) if "/" in rides else rides,
            "models": files.qualified(workspace.registry.path),
        }
        view = cls(workspace.spark, workspace.warehouse_dir, name)
        files.write_json(view._note, sources)
        return view

    def read(self) -> DataFrame:
        """Return the currently stored rides, scored with the active model release."""
        sources = self._sources()
        rides = open_input(
            self.spark, sources["rides"], LIVE_RIDES_SCHEMA
        ).read_growing()
        models = PublishedModels(
            self.spark, ModelRegistry(self.spark, sources["models"]).current()
        )
        return build_dashboard_rows(rides, models).select(*DASHBOARD_SCHEMA.names)

    def register(self) -> DataFrame:
        """Register the view under its name as a temporary view in this session.

        The temporary view picks up new files in a plain directory, and every batch and release
        this application writes. Those from other applications appear on the next `read` or
        `register`.
        """
        self.read().createOrReplaceTempView(self.name)
        subscribe_to_changes(
            (self.spark, self.name), set(self._sources().values()), self.register
        )
        return self.spark.table(self.name)

    def _sources(self) -> dict[str, str]:
        sources = Files(self.spark).read_json(self._note)
        if sources is None:
            raise FileNotFoundError(f"No view has been published as {self._note}.")
        return sources
