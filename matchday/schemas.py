"""Table layouts of the tournament warehouse.

Three kinds of table live here:

* delivered files (tournaments, teams, stadiums): every column is text, named
  by the file header;
* base tables: the six typed, keyed tables the warehouse stores;
* marts and reports: the stored aggregates built from the base tables.

Everything is declared; no job infers a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Outcome strings that carry a result, compared exactly (case and spaces matter).
HOME_WIN = "home team win"
AWAY_WIN = "away team win"
DRAW = "draw"

# Given-name placeholder used when a player has no given name.
NAME_PLACEHOLDER = "not applicable"

# Position labels, in the order their flags are tested.
POSITION_LABELS = ("GoalKeeper", "Defender", "Midfielder", "Forward")
UNKNOWN_POSITION = "Unknown"

# Label shown for a missing total in the tournament overview.
MISSING_LABEL = "Data Missing"

BASE_TABLES = ("tournaments", "teams", "stadiums", "players", "matches", "goals")


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, I, B, D, L = T.StringType(), T.IntegerType(), T.ByteType(), T.DateType(), T.LongType()
AVG = T.DecimalType(9, 4)

# Delivered text files: header names as they arrive.
TOURNAMENT_FILE = _struct([
    ("tournament_id", S), ("year", S), ("host_country", S), ("winner", S),
    ("count_teams", S), ("group_stage", S), ("final_round", S), ("round_of_16", S),
    ("quarter_finals", S), ("semi_finals", S),
])
TEAM_FILE = _struct([
    ("team_id", S), ("team_name", S), ("team_code", S), ("confederation_name", S),
])
STADIUM_FILE = _struct([
    ("stadium_id", S), ("stadium_name", S), ("city_name", S), ("country_name", S),
    ("stadium_capacity", S),
])

# Stored base tables.
TOURNAMENTS = _struct([
    ("tournament_id", S), ("year", I), ("host_country", S), ("winner", S),
    ("number_of_teams", I), ("group_stage", B), ("round_of_16", B),
    ("quarter_finals", B), ("semi_finals", B), ("final", B),
])
TEAMS = _struct([("team_id", S), ("team_name", S), ("team_code", S), ("confederation", S)])
STADIUMS = _struct([
    ("stadium_id", S), ("stadium_name", S), ("city_name", S), ("country_name", S),
    ("stadium_capacity", I),
])
PLAYERS = _struct([
    ("player_id", S), ("family_name", S), ("given_name", S), ("goal_keeper", B),
    ("defender", B), ("midfielder", B), ("forward", B), ("count_tournaments", I),
])
MATCHES = _struct([
    ("match_id", S), ("match_date", D), ("stadium_id", S), ("home_team_id", S),
    ("away_team_id", S), ("tournament_id", S), ("stage", S), ("home_team_score", I),
    ("away_team_score", I), ("outcome", S),
])
GOALS = _struct([
    ("goal_id", S), ("match_id", S), ("player_id", S), ("team_id", S), ("minute", I),
    ("match_period", S), ("own_goal", B), ("penalty", B),
])

# Marts.
PLAYER_STATISTICS = _struct([
    ("player_id", S), ("player_name", S), ("total_goals", L), ("appearances", L),
    ("position", S), ("avg_goals_per_match", AVG),
])
TEAM_PERFORMANCE = _struct([
    ("team_id", S), ("team_name", S), ("tournament_id", S), ("wins", L), ("losses", L),
    ("draws", L), ("goals_scored", L), ("goals_conceded", L), ("goal_difference", L),
    ("confederation", S),
])
TOURNAMENT_SUMMARY = _struct([
    ("tournament_id", S), ("year", I), ("host_country", S), ("winner", S),
    ("number_of_teams", I), ("group_stage", L), ("round_of_16", L), ("quarter_finals", L),
    ("semi_finals", L), ("final", L), ("total_matches", L), ("total_goals", L),
])
TOP_SCORERS = _struct([
    ("player_name", S), ("total_goals", L), ("position", S), ("avg_goals_per_match", AVG),
])
# Goals per player and match: what a batch of goals adds to.
GOAL_COUNTS = _struct([("player_id", S), ("match_id", S), ("goals", L)])
# Results per team and tournament: what a batch of matches adds to. A sum of goals over no match is
# NULL in the mart, so the number of matches in each sum is kept too.
TEAM_RESULTS = _struct([
    ("team_id", S), ("tournament_id", S), ("matches", L), ("wins", L), ("losses", L), ("draws", L),
    ("goals_scored", L), ("goals_conceded", L), ("goal_difference", L),
    ("matches_scored", L), ("matches_conceded", L), ("matches_compared", L),
])
# Matches and goals per tournament: what a batch of tournaments is joined with.
MATCH_TOTALS = _struct([("tournament_id", S), ("total_matches", L), ("total_goals", L)])

# Columns a checked delivery carries beside the table's own; line is the text of a rejected file line.
REJECT_FIELDS = tuple(
    T.StructField(name, S, True) for name in ("row_json", "reject_column", "reason", "line")
)

# Why a delivered row is rejected, in the order in which the rules are checked.
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"
CONFLICTING_KEY = "conflicting_key"
MISSING_PARENT = "missing_parent"

# Stored beside the columns of a base table: a hash of the row as delivered.
ROW_HASH = "row_hash"

STORED_SCHEMAS: dict[str, T.StructType] = {
    "tournaments": TOURNAMENTS,
    "teams": TEAMS,
    "stadiums": STADIUMS,
    "players": PLAYERS,
    "matches": MATCHES,
    "goals": GOALS,
    "player_statistics": PLAYER_STATISTICS,
    "team_performance": TEAM_PERFORMANCE,
    "tournament_summary": TOURNAMENT_SUMMARY,
    "top_scorers_snapshot": TOP_SCORERS,
    "player_match_goals": GOAL_COUNTS,
    "team_tournament_results": TEAM_RESULTS,
    "tournament_match_totals": MATCH_TOTALS,
}

# Primary key of every base table: its first column.
KEYS = {name: STORED_SCHEMAS[name].fieldNames()[0] for name in BASE_TABLES}


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str


# The seven foreign keys, children after parents.
FOREIGN_KEYS = (
    ForeignKey("matches", "stadium_id", "stadiums", "stadium_id"),
    ForeignKey("matches", "home_team_id", "teams", "team_id"),
    ForeignKey("matches", "away_team_id", "teams", "team_id"),
    ForeignKey("matches", "tournament_id", "tournaments", "tournament_id"),
    ForeignKey("goals", "match_id", "matches", "match_id"),
    ForeignKey("goals", "player_id", "players", "player_id"),
    ForeignKey("goals", "team_id", "teams", "team_id"),
)

# Longest text each stored column may hold, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "tournaments": {"tournament_id": 10, "host_country": 50, "winner": 50},
    "teams": {"team_id": 10, "team_name": 50, "team_code": 10, "confederation": 50},
    "stadiums": {"stadium_id": 10, "stadium_name": 100, "city_name": 50, "country_name": 50},
    "players": {"player_id": 10, "family_name": 50, "given_name": 50},
    "matches": {"match_id": 10, "stage": 50, "outcome": 50},
    "goals": {"goal_id": 10, "match_period": 50},
}

# How a delivered text file maps onto its table: stored column -> file column.
# Binding is by header name, so the position of final_round does not matter.
FILE_COLUMNS: dict[str, dict[str, str]] = {
    "tournaments": {
        "tournament_id": "tournament_id", "year": "year", "host_country": "host_country",
        "winner": "winner", "number_of_teams": "count_teams", "group_stage": "group_stage",
        "round_of_16": "round_of_16", "quarter_finals": "quarter_finals",
        "semi_finals": "semi_finals", "final": "final_round",
    },
    "teams": {
        "team_id": "team_id", "team_name": "team_name", "team_code": "team_code",
        "confederation": "confederation_name",
    },
    "stadiums": {
        "stadium_id": "stadium_id", "stadium_name": "stadium_name", "city_name": "city_name",
        "country_name": "country_name", "stadium_capacity": "stadium_capacity",
    },
}

FILE_SCHEMAS = {"tournaments": TOURNAMENT_FILE, "teams": TEAM_FILE, "stadiums": STADIUM_FILE}

STAGE_FLAGS = ("group_stage", "round_of_16", "quarter_finals", "semi_finals", "final")
