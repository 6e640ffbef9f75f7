"""Defaults shared by the jobs."""

# The five domestic leagues the jobs keep: Premier League, La Liga,
# Bundesliga, Serie A and Ligue 1.
TOP5_LEAGUES = ("GB1", "ES1", "L1", "IT1", "FR1")

# Season whose standings are reported when none is given.
DEFAULT_SEASON = 2022

# A season starts in July: dates from this month on belong to the season
# that starts in the same calendar year.
SEASON_START_MONTH = 7

# Leaderboard sizes.
TOP_K = 100
TOP_K_PER_LEAGUE = 10

# Thresholds of the output-per-appearance report and the value rankings.
MIN_APPEARANCES = 30
MIN_MARKET_VALUE = 500_000

# Seed of the repeatable holdout split and of the model search.
SEED = 42

# Largest number of rows a dimension table may have to be broadcast to every
# task of a join. Above it the join shuffles both sides instead.
BROADCAST_MAX_ROWS = 1_000_000
