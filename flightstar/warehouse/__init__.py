"""Audits, repairs and migrations for the historical tables published by earlier runs."""

from flightstar.warehouse.audits import (
    audit_foreign_keys,
    audit_lengths,
    audit_not_null,
    audit_partial_folders,
    audit_primary_keys,
    audit_unique,
)
from flightstar.warehouse.consolidation import consolidate_published_stars
from flightstar.warehouse.history import country_flows, star_join
from flightstar.warehouse.loading import load_constrained_warehouse
from flightstar.warehouse.maintenance import cascade_delete, repair_aircraft_keys

__all__ = [
    "audit_foreign_keys",
    "audit_lengths",
    "audit_not_null",
    "audit_partial_folders",
    "audit_primary_keys",
    "audit_unique",
    "cascade_delete",
    "consolidate_published_stars",
    "country_flows",
    "load_constrained_warehouse",
    "repair_aircraft_keys",
    "star_join",
]
