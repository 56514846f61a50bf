"""Data quality checks for missing, late, conflicting or unrecognised feed data."""

from flightstar.quality.answers import detail_request_health
from flightstar.quality.codes import misplaced_airports, unresolved_codes
from flightstar.quality.deliveries import (
    late_arrivals,
    missed_runs,
    snapshot_reconciliation,
)
from flightstar.quality.sightings import (
    fill_missing_models,
    position_jumps,
    registration_conflicts,
)

__all__ = [
    "detail_request_health",
    "fill_missing_models",
    "late_arrivals",
    "misplaced_airports",
    "missed_runs",
    "position_jumps",
    "registration_conflicts",
    "snapshot_reconciliation",
    "unresolved_codes",
]
