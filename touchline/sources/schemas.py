"""Declared schemas of the raw football tables.

Each table lists the columns the jobs rely on with their Spark types. Readers
bind columns by name, cast them to these types, pass other columns through and
fail when a declared column is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
DT = T.DateType()
B = T.BooleanType()

# The 41 model features of the season statistics, in the provider's order,
# under the snake_case names used inside the library.
SEASON_STAT_FEATURES: list[tuple[str, T.DataType]] = [
    ("age", L), ("pos", S), ("matches_played", L), ("avg_mins_per_match", L),
    ("goals", L), ("assists", L), ("non_penalty_goals", L),
    ("expected_goals", D), ("exp_npg", D),
    ("progressive_carries", L), ("progressive_passes", L),
    ("goals_p90", D), ("assists_p90", D),
    ("tackles_attempted", L), ("tackles_won", L), ("interceptions", L),
    ("clearances", L), ("passes_completed", L),
    ("pass_completion_pct", D),
    ("key_passes", L), ("take_ons_attempted", L),
    ("successful_take_ons_pct", D),
    ("total_shots", L),
    ("shots_p90", D), ("goals_per_shot", D), ("shot_creating_actions_p90", D),
    ("goal_creating_actions_p90", D), ("aerial_duels_won_pct", D),
    ("dribbles_tackled_pct", D),
    ("shots_blocked", L), ("passes_blocked", L), ("errors_made", L),
    ("touches_def_pen", L), ("possessions_lost", L), ("goals_against", L),
    ("goals_against_p90", D),
    ("saves", L),
    ("saves_pct", D),
    ("clean_sheets", L),
    ("clean_sheets_pct", D), ("penalty_saves_pct", D),
]

FEATURE_NAMES = [name for name, _ in SEASON_STAT_FEATURES]

# Column headers of the season statistics files as the provider writes them,
# in the same order as SEASON_STAT_FEATURES. Exports use them again.
SEASON_STAT_SOURCE_HEADERS = [
    "age", "pos", "Matches Played", "Avg Mins per Match",
    "Goals", "Assists", "Non Penalty Goals", "Expected Goals", "Exp NPG",
    "Progressive Carries", "Progressive Passes", "Goals p 90", "Assists p 90",
    "Tackles attempted", "Tackles Won", "Interceptions", "Clearances",
    "Passes Completed", "Pass completion %", "Key passes",
    "Take ons attempted", "% Successful take-ons",
    "Total Shots", "Shots p 90", "Goals per shot",
    "Shot creating actions p 90", "Goal creating actions p 90",
    "% Aerial Duels won",
    "% Dribbles tackled", "Shots blocked", "Passes blocked",
    "Errors made", "touches_def_pen", "Possessions lost",
    "Goals Against", "Goals against p 90", "Saves", "Saves %",
    "Clean Sheets", "% Clean sheets", "% Penalty saves",
]

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "competitions": [
        ("competition_id", S), ("name", S), ("type", S), ("sub_type", S),
        ("country_name", S), ("domestic_league_code", S),
        ("is_major_national_league", B),
    ],
    "clubs": [
        ("club_id", L), ("club_code", S), ("name", S),
        ("domestic_competition_id", S), ("squad_size", L), ("average_age", D),
        ("foreigners_number", L), ("stadium_seats", L), ("last_season", L),
    ],
    "players": [
        ("player_id", L), ("first_name", S), ("last_name", S), ("name", S),
        ("last_season", L), ("current_club_id", L),
        ("country_of_citizenship", S), ("date_of_birth", DT), ("position", S),
        ("sub_position", S), ("foot", S), ("height_in_cm", L),
    ],
    "games": [
        ("game_id", L), ("competition_id", S), ("season", L), ("round", S),
        ("date", DT), ("home_club_id", L), ("away_club_id", L),
        ("home_club_goals", L), ("away_club_goals", L), ("attendance", L),
        ("competition_type", S),
    ],
    "club_games": [
        ("game_id", L), ("club_id", L), ("own_goals", L), ("own_position", L),
        ("opponent_id", L), ("opponent_goals", L), ("hosting", S),
        ("is_win", I),
    ],
    "appearances": [
        ("appearance_id", S), ("game_id", L), ("player_id", L),
        ("player_club_id", L), ("player_current_club_id", L), ("date", DT),
        ("player_name", S), ("competition_id", S), ("yellow_cards", L),
        ("red_cards", L), ("goals", L), ("assists", L), ("minutes_played", L),
    ],
    "player_valuations": [
        ("player_id", L), ("date", DT), ("market_value_in_eur", L),
        ("current_club_id", L), ("player_club_domestic_competition_id", S),
    ],
    "transfers": [
        ("player_id", L), ("transfer_date", DT), ("transfer_season", S),
        ("from_club_id", L), ("to_club_id", L), ("from_club_name", S),
        ("to_club_name", S), ("transfer_fee", D), ("market_value_in_eur", D),
        ("player_name", S),
    ],
    "season_stats": [
        ("player", S), ("nation", S), ("squad", S), ("comp", S), ("born", D),
        ("season", S),
    ] + SEASON_STAT_FEATURES,
}

# The eight tables of the first provider, in load order.
PROVIDER_TABLES = [
    "competitions", "clubs", "players", "appearances", "games", "club_games",
    "transfers", "player_valuations",
]

# Key columns per table, used by audits and by the curated layout.
TABLE_KEYS: dict[str, list[str]] = {
    "competitions": ["competition_id"],
    "clubs": ["club_id"],
    "players": ["player_id"],
    "games": ["game_id"],
    "club_games": ["game_id", "club_id"],
    "appearances": ["game_id", "player_id"],
    "player_valuations": ["player_id", "date"],
    "transfers": ["player_id"],
    "season_stats": ["player", "season"],
}


def struct_type(table: str) -> T.StructType:
    """The declared schema of ``table`` as a StructType."""
    return T.StructType([T.StructField(n, t, True) for n, t in SCHEMAS[table]])
