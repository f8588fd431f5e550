"""Shared job context: input tables, the dataset's store, and stored models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabula.operators import model as M
from tabula.session import use_utc
from tabula.sources.store import Store
from tabula.sources.tables import read_table, table_fingerprint


class Job:
    """Inputs and outputs of the jobs over one dataset folder.

    Results and models go to a namespace tied to that folder, so jobs over
    different datasets never read each other's models.  A saved model carries
    a fingerprint of every table the job had read; a stored model is reused
    only while those tables still have the same files, otherwise it is fitted
    again on today's files and replaces the stored one.
    """

    def __init__(self, spark: SparkSession, base: str, store: Store | None = None):
        use_utc(spark)
        self.spark = spark
        self.base = base
        self.store = (store or Store.for_dataset(spark, base)).create_namespace()
        self.tables_read: set[str] = set()

    def table(self, name: str) -> DataFrame:
        self.tables_read.add(name)
        return read_table(self.spark, self.base, name)

    def inputs(self, names) -> dict[str, str]:
        return {n: table_fingerprint(self.spark, self.base, n) for n in sorted(names)}

    def save(self, model: M.Model) -> M.Model:
        """Store ``model``, stamped with the fingerprints of the tables read so far."""
        model.params = {**model.params, "inputs": self.inputs(self.tables_read)}
        M.save_model(self.store, model)
        return model

    def is_fresh(self, table: str, model: str | None = None) -> bool:
        """True if stored ``table`` was made whole from the tables' current files and, if given, the stored ``model``."""
        commit = self.store.commit_of(table)
        stamped = dict(commit["inputs"]) if commit else {}
        if not stamped or stamped.pop("model", None) != (model and self.store.model_version(model)):
            return False
        return self.inputs(stamped) == stamped

    def scored(self, table: str, model: str, sources: list[str], score: Callable[[], DataFrame], anew: bool = False) -> DataFrame:
        """Stored predictions ``table``; scored (again) if ``anew``, or if ``model`` or the ``sources`` have changed since."""
        if anew or not self.is_fresh(table, model):
            rows = score()
            self.store.write_table(rows, table, inputs={**self.inputs(sources), "model": self.store.model_version(model)})
        return self.store.read_table(table)

    def is_current(self, model: M.Model) -> bool:
        """True while every table the model was fitted on has the same files."""
        stamped = model.params.get("inputs")
        if not stamped:
            return False
        return self.inputs(stamped) == stamped

    def model(self, name: str, train: Callable[[], M.Model]) -> M.Model:
        """The stored model ``name`` if its inputs are unchanged; else fitted
        on the current tables and stored, replacing the old one."""
        if self.store.has_model(name):
            stored = M.load_model(self.store, name)
            if self.is_current(stored):
                return stored
        return self.save(train())

    def weights(self, model: M.Model) -> DataFrame:
        return M.weights(self.spark, model)
