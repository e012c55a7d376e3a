"""Rule constants the loader and the checks share.

Team aliases and suspended-game date overrides are data (the ``team_aliases`` and
``date_overrides`` tables); only the provider column aliases stay in code because
they are applied to schema metadata on the driver, before any data is read.
"""

from __future__ import annotations

# Player-feed column aliases: each warehouse column name with the provider
# column names that may stand for it, in priority order.
COLUMN_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("team", ("team_title", "team_name")),
    ("player_name", ("player", "name")),
    ("minutes", ("time", "min")),
    ("xg", ("expected_goals",)),
    ("xa", ("expected_assists",)),
    ("xg_chain", ("xgchain", "xgchain_value")),
    ("xg_buildup", ("xgbuildup", "xgbuildup_value")),
    ("key_passes", ("kp",)),
    ("yellow_card", ("yellow_cards", "yellow")),
    ("red_card", ("red_cards", "red")),
)

# Matches a full league season holds: 20 teams in a double round robin.
EXPECTED_MATCHES_PER_SEASON = 380

# Position text that marks a squad member as not starting; compared exactly.
SUBSTITUTE = "Substitute"

# Report thresholds and sizes.
MIN_XG = 5
MIN_MINUTES = 900
TOP_PLAYERS = 10
TOP_TEAMS = 5
STARTERS = 11

# Vector length of a stored news article embedding.
EMBEDDING_DIM = 1536

# Row bound under which a rule table (aliases, overrides) is broadcast to joins.
MAX_BROADCAST_ROWS = 1_000_000

# The provider's name for players it could not identify; compared like any name.
UNKNOWN_PLAYER = "Unknown Player"

# Earlier matches that a team's form covers.
FORM_MATCHES = 5
