"""Declared schemas, table readers and report writers."""

from catalog_pulse.sources.readers import (
    read_export,
    read_inventory,
    read_policy,
    read_table,
    read_tracker,
)
from catalog_pulse.sources.schemas import INVENTORY, POLICY, TRACKER
from catalog_pulse.sources.writers import (
    checkpoint_dir,
    discard,
    materialize,
    publish_root,
    write_bucketed_table,
    write_table,
)

__all__ = [
    "INVENTORY",
    "POLICY",
    "TRACKER",
    "checkpoint_dir",
    "discard",
    "materialize",
    "publish_root",
    "read_export",
    "read_inventory",
    "read_policy",
    "read_table",
    "read_tracker",
    "write_bucketed_table",
    "write_table",
]
