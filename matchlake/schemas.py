"""Fixed schemas of the landed feeds, the rule tables and the warehouse tables.

Every read passes one of these schemas, so no job ever infers types from data,
an empty table can still be read, and a partition column such as ``season`` stays
text instead of being discovered as an integer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

METRIC = DecimalType(28, 18)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- raw feeds -------------------------------------------------------------

MATCH_FEED = _schema(
    ("src_row", LongType()),
    ("season", StringType()),
    ("game_id", LongType()),
    ("date", TimestampNTZType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_goals", IntegerType()),
    ("away_goals", IntegerType()),
    ("home_xg", DoubleType()),
    ("away_xg", DoubleType()),
    ("fetched_at", TimestampNTZType()),
)

# Player feed as provider A delivers it; other providers may use other column
# names, which ``standardize_columns`` maps onto PLAYER_FEED.
PLAYER_FEED_PROVIDER = _schema(
    ("src_row", LongType()),
    ("season", StringType()),
    ("game_id", LongType()),
    ("team", StringType()),
    ("player", StringType()),
    ("time", StringType()),
    ("goals", StringType()),
    ("assists", StringType()),
    ("shots", StringType()),
    ("xg", DoubleType()),
    ("xa", DoubleType()),
    ("xgchain", DoubleType()),
    ("xgbuildup", DoubleType()),
    ("kp", StringType()),
    ("yellow_cards", StringType()),
    ("red_cards", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# Player feed after its columns carry the warehouse names.
PLAYER_FEED = _schema(
    ("src_row", LongType()),
    ("season", StringType()),
    ("game_id", LongType()),
    ("team", StringType()),
    ("player_name", StringType()),
    ("minutes", StringType()),
    ("goals", StringType()),
    ("assists", StringType()),
    ("shots", StringType()),
    ("xg", DoubleType()),
    ("xa", DoubleType()),
    ("xg_chain", DoubleType()),
    ("xg_buildup", DoubleType()),
    ("key_passes", StringType()),
    ("yellow_card", StringType()),
    ("red_card", StringType()),
    ("fetched_at", TimestampNTZType()),
)

LINEUP_FEED = _schema(
    ("src_row", LongType()),
    ("season", StringType()),
    ("game", StringType()),
    ("team", StringType()),
    ("player", StringType()),
    ("position", StringType()),
    ("shots_on_target", StringType()),
    ("fouls_committed", StringType()),
    ("fouls_suffered", StringType()),
    ("offsides", StringType()),
    ("saves", StringType()),
    ("goals_conceded", StringType()),
    ("fetched_at", TimestampNTZType()),
)

TEAM_ALIASES = _schema(("spelling", StringType()), ("canonical", StringType()))

DATE_OVERRIDES = _schema(
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("month", StringType()),
    ("dates", ArrayType(StringType())),
)

FIXTURE_FEED = _schema(
    ("snapshot_id", LongType()),
    ("fixture_id", LongType()),
    ("polled_at", TimestampNTZType()),
    ("kickoff", TimestampNTZType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("status", StringType()),
    ("raw_json", StringType()),
)

NEWS_FEED = _schema(
    ("url", StringType()),
    ("title", StringType()),
    ("published_date", TimestampNTZType()),
    ("content_json", StringType()),
    ("embedding", ArrayType(FloatType())),
)

# --- warehouse -------------------------------------------------------------

MATCHES = _schema(
    ("id", LongType()),
    ("season", StringType()),
    ("date", DateType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("home_xg", METRIC),
    ("away_xg", METRIC),
)

PLAYER_STATS = _schema(
    ("id", LongType()),
    ("match_id", LongType()),
    ("season", StringType()),
    ("team", StringType()),
    ("player_name", StringType()),
    ("minutes", IntegerType()),
    ("goals", IntegerType()),
    ("assists", IntegerType()),
    ("shots", IntegerType()),
    ("xg", METRIC),
    ("xa", METRIC),
    ("xg_chain", METRIC),
    ("xg_buildup", METRIC),
    ("key_passes", IntegerType()),
    ("yellow_card", IntegerType()),
    ("red_card", IntegerType()),
)

LINEUPS = _schema(
    ("id", LongType()),
    ("match_id", LongType()),
    ("season", StringType()),
    ("team", StringType()),
    ("player_name", StringType()),
    ("position", StringType()),
    ("is_starter", BooleanType()),
    ("shots_on_target", IntegerType()),
    ("fouls_committed", IntegerType()),
    ("fouls_suffered", IntegerType()),
    ("offsides", IntegerType()),
    ("saves", IntegerType()),
    ("goals_conceded", IntegerType()),
)

QUARANTINE = _schema(
    ("feed", StringType()),
    ("src_row", LongType()),
    ("season", StringType()),
    ("reason", StringType()),
)

FIXTURES = _schema(
    ("id", LongType()),
    ("fixture_id", LongType()),
    ("date", TimestampNTZType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("status", StringType()),
    ("raw_json", VariantType()),
)

NEWS_ARTICLES = _schema(
    ("id", LongType()),
    ("url", StringType()),
    ("title", StringType()),
    ("published_date", TimestampNTZType()),
    ("content_json", VariantType()),
    ("embedding", ArrayType(FloatType())),
)

WAREHOUSE_TABLES = {"matches": MATCHES, "player_stats": PLAYER_STATS, "lineups": LINEUPS}

# Result of one ingest run, one row per season.
INGEST_SUMMARY = _schema(
    ("season", StringType()),
    ("matches_added", LongType()),
    ("player_rows_added", LongType()),
    ("lineup_rows_added", LongType()),
    ("quarantined_rows", LongType()),
    ("unlinked_lineup_rows", LongType()),
)

TABLE_ROWS = _schema(("table_name", StringType()), ("season", StringType()), ("rows", LongType()))

CHECK_RESULT = _schema(
    ("season", StringType()),
    ("check", StringType()),
    ("status", StringType()),
    ("observed", StringType()),
    ("expected", StringType()),
)

# One row per finished incremental ingest run.
INGEST_RUN_LOG = _schema(("cutoff", TimestampNTZType()))

# Stored fixtures: the public columns plus the snapshot ordering that merges compare.
FIXTURE_STORE = _schema(
    ("fixture_id", LongType()),
    ("polled_at", TimestampNTZType()),
    ("snapshot_id", LongType()),
    ("kickoff", TimestampNTZType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("status", StringType()),
    ("raw_json", StringType()),
)
