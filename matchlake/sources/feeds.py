"""Readers for the landed feeds and rule tables.

Each reader passes a fixed schema (no inference) and filters seasons right after
the scan, so the filter reaches Parquet as a pushed predicate or, for a
season-partitioned landing folder, as partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.rules import COLUMN_ALIASES

FEED_FILES = {
    "match": "match_feed",
    "player": "player_feed",
    "lineup": "lineup_feed",
    "aliases": "team_aliases",
    "overrides": "date_overrides",
    "fixtures": "fixture_feed",
    "news": "news_feed",
}


def table_path(root: str, name: str) -> str:
    """Path of a landed table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def for_seasons(df: DataFrame, seasons: Iterable[str] | None) -> DataFrame:
    """Rows of the listed seasons; an empty or missing list keeps every season."""
    wanted = sorted({str(s) for s in seasons or ()})
    return df.where(F.col("season").isin(wanted)) if wanted else df


def stream_path(root: str, name: str) -> str:
    """The path of a landed table for a file stream, whether it is one file or a folder.

    Streams refuse the plain path of a single file but take a pattern that matches it.
    """
    return f"{table_path(root, name)[:-1]}[t]"


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def read_match_feed(
    spark: SparkSession, path: str, seasons: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Match results and team xG per game, every column as delivered."""
    return for_seasons(_read(spark, path, schemas.MATCH_FEED, fmt), seasons)


def standardize_columns(
    df: DataFrame, aliases: Sequence[tuple[str, Sequence[str]]] = COLUMN_ALIASES
) -> DataFrame:
    """Lower-case column names and give provider columns their warehouse names.

    For each warehouse name not already present, the first alias present is
    renamed to it; other aliases keep their names.  Works on schema metadata only.
    """
    lowered = [c.lower() for c in df.columns]
    clashes = sorted({c for c in lowered if lowered.count(c) > 1})
    if clashes:
        raise ValueError(f"columns equal after lower-casing: {clashes}")
    names = list(lowered)
    for target, candidates in aliases:
        if target in names:
            continue
        for alias in candidates:
            if alias in names:
                names[names.index(alias)] = target
                break
    return df.toDF(*names)


def read_player_feed(
    spark: SparkSession,
    path: str,
    seasons: Sequence[str] = (),
    schema: StructType = schemas.PLAYER_FEED_PROVIDER,
    aliases: Sequence[tuple[str, Sequence[str]]] = COLUMN_ALIASES,
    fmt: str = "parquet",
) -> DataFrame:
    """Player metrics per game with warehouse column names.

    ``schema`` is the provider's own layout; columns are renamed through the alias
    list before anything else, then cast to the warehouse-named feed schema.
    """
    renamed = standardize_columns(_read(spark, path, schema, fmt), aliases)
    missing = [f.name for f in schemas.PLAYER_FEED if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"player feed lacks columns {missing}")
    extra = [c for c in renamed.columns if c not in schemas.PLAYER_FEED.fieldNames()]
    typed = renamed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PLAYER_FEED], *extra
    )
    return for_seasons(typed, seasons)


def read_lineup_feed(
    spark: SparkSession, path: str, seasons: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Squad members per game keyed by a provider game label, counts kept as text."""
    return for_seasons(_read(spark, path, schemas.LINEUP_FEED, fmt), seasons)


def read_team_aliases(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TEAM_ALIASES)


def read_date_overrides(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.DATE_OVERRIDES)


def read_fixture_feed(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.FIXTURE_FEED)


def read_news_feed(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.NEWS_FEED)


@dataclass(frozen=True)
class Feeds:
    """The three football feeds and the two rule tables the loader reads."""

    match: DataFrame
    player: DataFrame
    lineup: DataFrame
    aliases: DataFrame
    overrides: DataFrame

    def where(self, cond) -> Feeds:
        """The same feeds restricted by a row condition on the three feeds (e.g. a fetch cutoff)."""
        return Feeds(
            self.match.where(cond), self.player.where(cond), self.lineup.where(cond),
            self.aliases, self.overrides,
        )


def load_feeds(spark: SparkSession, root: str, seasons: Sequence[str] = ()) -> Feeds:
    """All five loader inputs from a landing folder holding ``<name>.parquet`` files."""
    return Feeds(
        match=read_match_feed(spark, table_path(root, FEED_FILES["match"]), seasons),
        player=read_player_feed(spark, table_path(root, FEED_FILES["player"]), seasons),
        lineup=read_lineup_feed(spark, table_path(root, FEED_FILES["lineup"]), seasons),
        aliases=read_team_aliases(spark, table_path(root, FEED_FILES["aliases"])),
        overrides=read_date_overrides(spark, table_path(root, FEED_FILES["overrides"])),
    )
