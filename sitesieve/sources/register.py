"""Catalog of a store's four layers, which are loaded once and then updated incrementally by separate jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesieve.functions.geometry import POINT_TYPE, SHAPE_TYPE
from sitesieve.operators.ordering import with_row_number, validate_primary_key
from sitesieve.runtime import checkpoint, run_in_parallel, spread, spread_evenly
from sitesieve.sources.layers import (
    cluster_spatially,
    point_layer,
    polygon_layer,
    ring_layer,
)
from sitesieve.sources.store import Store, StoredTable
from sitesieve.sources.tables import read_table

# Schemas of the layers that support appends. `source_id` is an appended row's id in its source batch.
_SCHEMAS = {
    "candidate_sites": f"id long, source_id long, name string, tech string, geom {POINT_TYPE}",
    "substations": f"id long, source_id long, name string, geom {POINT_TYPE}",
    "exclusion_zones": f"id long, source_id long, name string, geom {SHAPE_TYPE}",
}
_READERS = {
    "candidate_sites": point_layer,
    "substations": point_layer,
    "exclusion_zones": polygon_layer,
    "municipalities": ring_layer,
}
LAYER_NAMES = tuple(_READERS)


class LayerCatalog:
    """Provides access to the layers written by any load job, keyed by input table name."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def table(self, name: str) -> StoredTable:
        """Return the table for a layer, which may not exist yet."""
        return self.store.layer(name, _SCHEMAS.get(name))

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a layer."""
        return spread(
            self.table(name).read(), "gid" if name == "municipalities" else "id"
        )

    def load_missing(self, data_dir: str, *names: str) -> LayerCatalog:
        """Run a full load of each named layer that does not exist yet. Invalid geometries are stored as null."""
        missing_names = [name for name in names if not self.table(name).exists()]
        if missing_names:
            run_in_parallel(
                self.store.spark,
                *(partial(self._load, data_dir, name) for name in missing_names),
            )
        return self

    def append(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Append a validated batch, assigning sequential ids in ``source_id`` order, and return the full layer.

        Rows that are not ``accepted`` are quarantined with their ``status``. Both writes are idempotent on
        ``source_id``, so a batch can be replayed, or resumed after a failure, without creating duplicates.
        """
        quarantine = self.store.quarantine(f"delivered_{name}")
        checkpointed_df = checkpoint(batch_df)
        validate_primary_key(checkpointed_df, "source_id")
        rejected_df = checkpointed_df.where("NOT accepted").drop("accepted", "geom")
        quarantine.append(
            rejected_df.join(
                quarantine.read_or_empty(rejected_df), "source_id", "left_anti"
            )
        )

        existing_df = self.table(name).read()
        new_df = checkpointed_df.where("accepted").join(
            existing_df.dropna(subset="source_id"), "source_id", "left_anti"
        )
        # Ids of rows quarantined during the initial load stay reserved, because a repair may still restore those rows.
        used_ids_df = existing_df.select("id").union(
            self.store.quarantine(name).read_or_empty(existing_df).select("id")
        )
        first_id = (used_ids_df.agg(F.max("id")).first()[0] or 0) + 1
        keyed_df = with_row_number(
            new_df.select(existing_df.columns[1:]), "id", ["source_id"], first_id
        )
        validate_primary_key(
            existing_df.select("id").union(keyed_df.select("id")), "id"
        )
        return self.table(name).append(keyed_df.select(existing_df.columns)).read()

    def _load(self, data_dir: str, name: str) -> None:
        source_df = read_table(self.store.spark, data_dir, name)
        key, reader = source_df.columns[0], _READERS[name]
        validate_primary_key(source_df, key)
        layer_df = (
            reader(source_df)
            if reader is point_layer
            else checkpoint(reader(spread_evenly(source_df, key)))
        )
        self.table(name).replace(cluster_spatially(layer_df, key))
