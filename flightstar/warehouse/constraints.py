"""Constraints declared for the published tables. Each is scoped to one `folder`, since every run has its own ids.

None of these constraints were enforced when the tables were written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. `links` maps each foreign key column to the parent table whose `id` it references."""

    primary_key: str = "id"
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    links: Mapping[str, str] = field(default_factory=dict)


CONSTRAINTS = {
    "published_airlines": TableConstraints(
        not_null=("airline_iata",),
        unique=("airline_iata",),
        max_lengths={"airline_iata": 2, "airline_name": 128},
    ),
    "published_airports": TableConstraints(
        unique=("airport_name", "airport_iata", "airport_icao"),
        max_lengths={
            "airport_name": 128,
            "airport_iata": 3,
            "airport_icao": 4,
            "airport_region_name": 128,
            "airport_country_code": 2,
        },
    ),
    "published_datetimes": TableConstraints(unique=("utc",)),
    "published_aircrafts": TableConstraints(
        max_lengths={
            "aircraft_registration": 128,
            "aircraft_model": 128,
            "aircraft_code": 6,
        },
        links={"airline_id": "published_airlines"},
    ),
    # Fact rows were published without an id, so the line number serves as the primary key.
    "published_flights": TableConstraints(
        primary_key="line_no",
        links={
            "origin_airport_id": "published_airports",
            "destination_airport_id": "published_airports",
            "aircraft_id": "published_aircrafts",
            "datetimes_id": "published_datetimes",
        },
    ),
}
