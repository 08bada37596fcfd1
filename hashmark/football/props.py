"""Season-long player props: parse quotes from stored betting pages, track line movement and settle outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.football.players import QUALIFYING_WEEKS_THRESHOLD
from hashmark.football.plays import filter_regular_season
from hashmark.functions import betting, text
from hashmark.functions.basic import flag, sample_std
from hashmark.operators.markup import (
    Selector,
    extract_card_contents,
    extract_nested_texts,
)
from hashmark.operators.ordering import greatest_per_key

# HTML selectors for the betting pages.
CARD = Selector(
    "div",
    "sportsbook-responsive-card-container__card selected",
    (("aria-labelledby", "game_category_Player Stats"),),
)
TITLE = Selector("a", "sportsbook-event-accordion__title")
CELL = Selector("li", "game-props-card17__cell double")
OUTCOME_LABEL = Selector("span", "sportsbook-outcome-cell__label")
ODDS = Selector("span", "sportsbook-odds american default-color")
EXPANDED_SECTION = Selector("div", "sportsbook-event-accordion__wrapper expanded")

# Maps each prop stat to the weekly stats column used to settle it.
PROP_STATS = {
    "receptions": "receptions",
    "rec_yards": "receiving_yards",
    "rec_tds": "receiving_tds",
    "rush_yards": "rushing_yards",
    "rush_tds": "rushing_tds",
    "pass_yards": "passing_yards",
    "pass_tds": "passing_tds",
    "qb_ints": "interceptions",
}

GAMES_PER_SEASON = 17
PRICE_COLUMNS = ("over_line", "over_odds", "under_line", "under_odds")
PROP_KEY = ("player_name", "stat")
_LINE_COLUMNS = ("over_line", "under_line")
_RECENCY_ORDER = ("captured_at", "page_id", "player_no")


def _with_cards(pages: DataFrame) -> DataFrame:
    card = extract_card_contents(
        F.col("html"), CARD, TITLE, CELL, {"line": OUTCOME_LABEL, "odds": ODDS}
    )
    return pages.withColumns({"stat": text.stat_from_url(F.col("url")), "card": card})


def _is_known_stat() -> Column:
    return F.col("stat").isin(*PROP_STATS)


def raw_quotes(pages: DataFrame) -> DataFrame:
    """Extract one row per page and player, with lines and odds as raw strings.

    In a page's selected card, title ``i`` maps to cells ``2i`` (over) and ``2i + 1`` (under). Missing values
    are null, and a page without a card produces no rows. Supports batch and streaming DataFrames.
    """

    def build_quote(title: Column, index: Column) -> Column:
        over, under = (F.get("card.cells", 2 * index + offset) for offset in (0, 1))
        prices = zip(
            (over["line"], over["odds"], under["line"], under["odds"]),
            PRICE_COLUMNS,
            strict=True,
        )
        price_fields = (price.alias(name) for price, name in prices)
        return F.struct(
            index.alias("player_no"), title.alias("player_name"), *price_fields
        )

    quotes = _with_cards(pages).select(
        "*", F.inline(F.transform("card.titles", build_quote))
    )
    return quotes.select(
        "url",
        "page_id",
        "player_no",
        "stat",
        "player_name",
        *PRICE_COLUMNS,
        "captured_at",
    )


def parse_quote_prices(quotes: DataFrame) -> DataFrame:
    """Parse raw lines and odds as numbers. ``unreadable`` counts the non-null values that failed to parse."""
    parsed = {
        name: (text.parse_line if name in _LINE_COLUMNS else text.parse_odds)(
            F.col(name)
        )
        for name in PRICE_COLUMNS
    }
    n_parse_failures = sum(
        flag(F.isnotnull(name) & value.isNull()) for name, value in parsed.items()
    )
    return quotes.withColumns({**parsed, "unreadable": n_parse_failures})


def outcome_labels(
    pages: DataFrame,
    container: Selector = EXPANDED_SECTION,
    item: Selector = OUTCOME_LABEL,
) -> DataFrame:
    """Extract one row per ``item`` inside a ``container`` anywhere on a page, numbered in document order."""
    labels = extract_nested_texts(F.col("html"), container, item)
    return pages.select("page_id", F.posexplode(labels).alias("label_no", "label"))


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's title and cell counts and a ``status``: the first failed validation check, or ``ok``."""
    counts = {
        f"n_{field}": F.zeroifnull(F.array_size(f"card.{field}"))
        for field in ("titles", "cells")
    }
    status = (
        F.when(F.isnull("html"), "no_html")
        .when(F.isnull("card"), "no_card")
        .when(F.col("n_titles") == 0, "empty")
        .when(F.col("n_cells") != 2 * F.col("n_titles"), "cell_mismatch")
        .when(~_is_known_stat(), "unknown_stat")
        .otherwise("ok")
    )
    return (
        _with_cards(pages)
        .withColumns(counts)
        .select("page_id", "stat", *counts, status.alias("status"))
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest capture of each URL, using only ids and timestamps to keep HTML out of the aggregation."""
    latest_ids = pages.groupBy("url").agg(
        F.max(F.struct("captured_at", "page_id"))["page_id"].alias("page_id")
    )
    return pages.join(latest_ids, "page_id", "left_semi")


def get_latest_quotes(
    quotes: DataFrame,
    extra_keys: Sequence[str] = (),
    price_cols: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Return the latest quote and quote count per player, stat and ``extra_keys``. Supports batch and streaming."""
    keys = [*PROP_KEY, *extra_keys]
    latest = greatest_per_key(
        quotes.select(*keys, *_RECENCY_ORDER, *price_cols),
        keys,
        _RECENCY_ORDER,
        "n_quotes",
    )
    return latest.select(*keys, "n_quotes", "page_id", "captured_at", *price_cols)


def pivot_quotes(
    quotes: DataFrame, stats: Sequence[str] = tuple(PROP_STATS)
) -> DataFrame:
    """Pivot raw quotes to one row per player, with the latest cleaned lines, odds and capture time for each stat."""
    quote = F.struct(*_RECENCY_ORDER, *PRICE_COLUMNS)
    latest = (
        quotes.filter(F.col("stat").isin(*stats))
        .groupBy("player_name")
        .agg(
            *(F.max(F.when(F.col("stat") == stat, quote)).alias(stat) for stat in stats)
        )
    )
    cleaners = {
        name: text.clean_line if name in _LINE_COLUMNS else text.clean_odds
        for name in PRICE_COLUMNS
    }

    def build_stat_columns(stat: str) -> list[Column]:
        prices = (
            clean(F.col(stat)[name]).alias(f"{stat}_{name}")
            for name, clean in cleaners.items()
        )
        return [*prices, F.col(stat)["captured_at"].alias(f"{stat}_timestamp")]

    return latest.select(
        "player_name",
        *(column for stat in stats for column in build_stat_columns(stat)),
    )


def compute_fair_odds(quotes: DataFrame) -> DataFrame:
    """Compute the no-vig probability from each prop's latest raw quote. ``EVEN`` is treated as +100.

    The two implied probabilities sum to more than 1. ``margin`` is that overround, and ``over_prob`` is the over's
    probability with it removed. Both are null unless the latest quote has two parseable prices on the same line.
    Older quotes are not used as a fallback because they are no longer offered.
    """
    odds_cols = ["over_odds", "under_odds"]
    lines_match = F.col("over_line") == F.col("under_line")
    over_implied, under_implied = (
        F.when(lines_match, betting.implied_probability(F.col(name)))
        for name in odds_cols
    )
    return parse_quote_prices(
        get_latest_quotes(quotes).replace("EVEN", "+100", odds_cols)
    ).select(
        *PROP_KEY,
        "captured_at",
        F.col("over_line").alias("line"),
        *odds_cols,
        (over_implied / (over_implied + under_implied)).alias("over_prob"),
        (over_implied + under_implied - 1).alias("margin"),
    )


def _get_closing_lines(
    quotes: DataFrame, period_col: str, period_expr: Column
) -> DataFrame:
    valid = quotes.filter(F.isnotnull("over_line")).withColumn(period_col, period_expr)
    closing_quotes = get_latest_quotes(valid, [period_col], ["over_line"])
    return closing_quotes.select(
        *PROP_KEY, period_col, F.col("over_line").alias("line"), "n_quotes"
    )


def compute_line_movement(quotes: DataFrame) -> DataFrame:
    """Compute each prop's daily closing line and its movement from parsed quotes, windowing over one row per day."""
    window = Window.partitionBy(*PROP_KEY).orderBy("capture_date")
    line = F.col("line")
    previous = F.lag("line").over(window)
    return _get_closing_lines(
        quotes, "capture_date", F.col("captured_at").cast("date")
    ).withColumns(
        {
            "previous_line": previous,
            "day_change": line - previous,
            "total_change": line - F.first(line).over(window),
        }
    )


def get_season_lines(quotes: DataFrame) -> DataFrame:
    """Return the latest line per player, known stat and season (the capture year) from parsed quotes."""
    return _get_closing_lines(
        quotes.filter(_is_known_stat()), "season", F.year("captured_at")
    ).drop("n_quotes")


def _aggregate_by_name_and_season(
    weekly: DataFrame, aggs_by_stat: dict[str, list[Column]], *shared_aggs: Column
) -> DataFrame:
    """Aggregate weekly rows by display name and season before exploding to one row per stat."""
    stat_structs = (
        F.struct(F.lit(stat).alias("stat"), *aggs)
        for stat, aggs in aggs_by_stat.items()
    )
    return (
        weekly.groupBy(F.col("player_display_name").alias("player_name"), "season")
        .agg(F.array(*stat_structs).alias("stats"), *shared_aggs)
        .select("*", F.inline("stats"))
        .drop("stats")
    )


def settle_season_lines(lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """Settle season lines against regular-season totals. Names matching zero or multiple players stay unsettled."""
    totals = _aggregate_by_name_and_season(
        filter_regular_season(weekly),
        {
            stat: [F.zeroifnull(F.sum(column)).cast("double").alias("total")]
            for stat, column in PROP_STATS.items()
        },
        F.countDistinct("player_id").alias("n_players"),
    )
    n_players = F.zeroifnull("n_players")
    total = F.col("total")
    outcome = F.when(n_players > 1, "ambiguous").otherwise(
        betting.over_under_outcome(total, F.col("line"))
    )
    return lines.join(totals, [*PROP_KEY, "season"], "left").select(
        *lines.columns,
        n_players.alias("n_players"),
        F.when(n_players == 1, total).alias("actual"),
        outcome.alias("outcome"),
    )


def compare_lines_to_history(lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute each season line's z-score against the player's most recent prior season with enough weeks."""
    aggs_by_stat = {
        stat: [
            F.count(column).alias("n_weeks"),
            F.avg(column).alias("weekly_mean"),
            sample_std(F.col(column)).alias("weekly_std"),
        ]
        for stat, column in PROP_STATS.items()
    }
    season_stats = F.struct(
        F.col("season").alias("history_season"), "n_weeks", "weekly_mean", "weekly_std"
    )
    career_stats = (
        _aggregate_by_name_and_season(weekly, aggs_by_stat)
        .filter(F.col("n_weeks") > QUALIFYING_WEEKS_THRESHOLD)
        .groupBy(*PROP_KEY)
        .agg(F.collect_list(season_stats).alias("one_per_season"))
    )
    prior_season = F.array_max(
        F.filter("one_per_season", lambda x: x["history_season"] < F.col("season"))
    )
    deviation = F.col("line") - GAMES_PER_SEASON * F.col("weekly_mean")
    return (
        lines.join(career_stats, list(PROP_KEY), "left")
        .withColumn("history", prior_season)
        .select(*lines.columns, "history.*")
        .withColumn(
            "line_z",
            F.try_divide(deviation, GAMES_PER_SEASON**0.5 * F.col("weekly_std")),
        )
    )
