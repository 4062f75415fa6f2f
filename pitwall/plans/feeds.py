"""Declarative specifications of the seven API feeds.

A feed is data, not code: the table its responses land in, how deep its
records sit (drivers nest an envelope of envelopes), and an ordered list of
``(output column, JSON path, type)`` for the flat table. One generic reader
(:mod:`pitwall.sources.responses`) serves every feed from these lists.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    path: str
    type: str  # "string", "bigint" or "double"


@dataclass(frozen=True)
class Feed:
    name: str            # short name: table name without ``_responses``
    table: str           # landed table name
    nested: bool         # True when records sit in inner envelopes
    fields: tuple        # ordered Field list of the flat table
    id_column: str | None = None   # column that identifies an entity
    partition_by: str | None = None

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def columns(self) -> list:
        return [f.name for f in self.fields]


def _fields(*rows) -> tuple:
    return tuple(Field(*r) for r in rows)


# Flat-table column mappings of each feed: (output column, JSON path, type),
# in output order.
COMPETITIONS = Feed("competition", "competition_responses", False, _fields(
    ("id", "id", "bigint"),
    ("city", "location.city", "string"),
    ("country", "location.country", "string"),
    ("name", "name", "string"),
), id_column="id")

CIRCUITS = Feed("circuit", "circuit_responses", False, _fields(
    ("capacity", "capacity", "bigint"),
    ("competition_id", "competition.id", "bigint"),
    ("competition_location_city", "competition.location.city", "string"),
    ("competition_location_country", "competition.location.country", "string"),
    ("competition_name", "competition.name", "string"),
    ("first_grand_prix", "first_grand_prix", "bigint"),
    ("id", "id", "bigint"),
    ("image", "image", "string"),
    ("lap_record_driver", "lap_record.driver", "string"),
    ("lap_record_time", "lap_record.time", "string"),
    ("lap_record_year", "lap_record.year", "bigint"),
    ("laps", "laps", "bigint"),
    ("length", "length", "string"),
    ("name", "name", "string"),
), id_column="id")

TEAMS = Feed("team", "team_responses", False, _fields(
    ("base", "base", "string"),
    ("chassis", "chassis", "string"),
    ("director", "director", "string"),
    ("engine", "engine", "string"),
    ("fastest_laps", "fastest_laps", "bigint"),
    ("first_team_entry", "first_team_entry", "bigint"),
    ("highest_race_finish_number", "highest_race_finish.number", "bigint"),
    ("highest_race_finish_position", "highest_race_finish.position", "bigint"),
    ("id", "id", "bigint"),
    ("logo", "logo", "string"),
    ("name", "name", "string"),
    ("pole_positions", "pole_positions", "bigint"),
    ("president", "president", "string"),
    ("technical_manager", "technical_manager", "string"),
    ("tyres", "tyres", "string"),
    ("world_championships", "world_championships", "bigint"),
), id_column="id")

DRIVERS = Feed("driver", "driver_responses", True, _fields(
    ("abbr", "abbr", "string"),
    ("birthdate", "birthdate", "string"),
    ("birthplace", "birthplace", "string"),
    ("country_code", "country.code", "string"),
    ("country_name", "country.name", "string"),
    ("grands_prix_entered", "grands_prix_entered", "bigint"),
    ("highest_grid_position", "highest_grid_position", "bigint"),
    ("highest_race_finish_number", "highest_race_finish.number", "bigint"),
    ("highest_race_finish_position", "highest_race_finish.position", "bigint"),
    ("id", "id", "bigint"),
    ("image", "image", "string"),
    ("name", "name", "string"),
    ("nationality", "nationality", "string"),
    ("number", "number", "bigint"),
    ("podiums", "podiums", "bigint"),
    ("world_championships", "world_championships", "bigint"),
), id_column="id")

RACES = Feed("race", "race_responses", False, _fields(
    ("circuit_id", "circuit.id", "bigint"),
    ("circuit_image", "circuit.image", "string"),
    ("circuit_name", "circuit.name", "string"),
    ("competition_id", "competition.id", "bigint"),
    ("city", "competition.location.city", "string"),
    ("country", "competition.location.country", "string"),
    ("competition_name", "competition.name", "string"),
    ("date", "date", "string"),
    ("distance", "distance", "string"),
    ("fastest_lap_driver_id", "fastest_lap.driver.id", "bigint"),
    ("fastest_lap_time", "fastest_lap.time", "string"),
    ("id", "id", "bigint"),
    ("current_lap", "laps.current", "bigint"),
    ("total_laps", "laps.total", "bigint"),
    ("season", "season", "bigint"),
    ("status", "status", "string"),
    ("timezone", "timezone", "string"),
    ("type", "type", "string"),
    ("weather", "weather", "string"),
), id_column="id", partition_by="season")

DRIVER_STANDINGS = Feed("driver_standing", "driver_standing_responses", False, _fields(
    ("behind", "behind", "double"),
    ("driver_abbr", "driver.abbr", "string"),
    ("driver_id", "driver.id", "bigint"),
    ("driver_image", "driver.image", "string"),
    ("driver_name", "driver.name", "string"),
    ("driver_number", "driver.number", "bigint"),
    ("points", "points", "double"),
    ("position", "position", "bigint"),
    ("season", "season", "bigint"),
    ("team_id", "team.id", "bigint"),
    ("team_logo", "team.logo", "string"),
    ("team_name", "team.name", "string"),
    ("wins", "wins", "bigint"),
), id_column="driver_id", partition_by="season")

TEAM_STANDINGS = Feed("team_standing", "team_standing_responses", False, _fields(
    ("points", "points", "double"),
    ("position", "position", "bigint"),
    ("season", "season", "bigint"),
    ("team_id", "team.id", "bigint"),
    ("team_logo", "team.logo", "string"),
    ("team_name", "team.name", "string"),
), id_column="team_id", partition_by="season")

ALL_FEEDS = (COMPETITIONS, CIRCUITS, TEAMS, DRIVERS, RACES, DRIVER_STANDINGS, TEAM_STANDINGS)
FEEDS = {f.name: f for f in ALL_FEEDS}

# Names of the flat tables each feed produces.
FLAT_TABLE = {
    "competition": "competitions",
    "circuit": "circuits",
    "team": "teams",
    "driver": "drivers",
    "race": "races",
    "driver_standing": "driver_rankings",
    "team_standing": "team_rankings",
}
