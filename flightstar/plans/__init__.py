"""End-to-end pipeline jobs that read input paths, write output, and are safe to rerun or restart."""

from flightstar.plans.archive import archive_raw_and_json
from flightstar.plans.backfill import backfill_late_files
from flightstar.plans.checking import audit_output, publish_and_audit
from flightstar.plans.importing import (
    import_files,
    import_line_tables,
    ingest_and_publish,
)
from flightstar.plans.runs import feed_to_star, scheduled_run
from flightstar.plans.tasks import (
    extract_flights,
    publish_star_csv,
    restart_load,
    transform_star,
)
from flightstar.plans.upkeep import (
    compact_history,
    compact_star_history,
    publish_atomically,
    restate_airports,
)
from flightstar.plans.upserts import (
    upsert_aircraft_dim,
    upsert_airline_lookup,
    upsert_airport_lookup,
)
from flightstar.plans.variants import conform_to_schema, history_star, star_compat

__all__ = [
    "archive_raw_and_json",
    "audit_output",
    "backfill_late_files",
    "compact_history",
    "compact_star_history",
    "conform_to_schema",
    "extract_flights",
    "feed_to_star",
    "history_star",
    "import_files",
    "import_line_tables",
    "ingest_and_publish",
    "publish_and_audit",
    "publish_atomically",
    "publish_star_csv",
    "restart_load",
    "restate_airports",
    "scheduled_run",
    "star_compat",
    "transform_star",
    "upsert_aircraft_dim",
    "upsert_airline_lookup",
    "upsert_airport_lookup",
]
