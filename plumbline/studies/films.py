"""Chart data for the report on which video games are adapted into films and how those films perform.

Rows are not deduplicated, and strings are compared exactly unless a function states that it normalizes them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from plumbline.functions.dates import MONTH_NAMES, is_between
from plumbline.functions.literals import array_literal, is_in, literal
from plumbline.functions.numbers import finite_or_null, is_finite
from plumbline.functions.text import normalize_company_name
from plumbline.operators.correlation import pair_correlations
from plumbline.operators.grouping import (
    aggregate,
    most_frequent,
    count_per_key_by_table,
    union_all,
)
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.operators.ordering import number_rows
from plumbline.operators.profiling import describe, histogram
from plumbline.session import small_frame

# Report settings: marker size per dollar, cumulative fraction of films at the end of each era, and score bins.
BUBBLE_SIZE_SCALE = 0.0000003
ERA_END_FRACTIONS = {
    "90s": Fraction(10, 42),
    "2000s": Fraction(28, 42),
    "2010s": Fraction(42, 42),
}
SCORE_BINS = {"low": 0, "width": 10, "bins": 10}


def gross_bubbles(films: DataFrame) -> DataFrame:
    """Return one bubble chart point, sized by gross, per film with a release date and a box office gross."""
    return films.filter(
        f"rel_date IS NOT NULL AND {is_finite('world_gross')}"
    ).selectExpr(
        "line_no",
        "title",
        "distributor",
        "rel_date",
        "world_gross",
        f"world_gross * {literal(BUBBLE_SIZE_SCALE)} AS bubble_size",
    )


def score_gross_points(films: DataFrame) -> DataFrame:
    """Return one scatter plot point per film with both a critic score and a box office gross."""
    valid_films = films.filter(
        f"{is_finite('critic_score')} AND {is_finite('world_gross')}"
    )
    return valid_films.selectExpr("line_no", "title", "critic_score", "world_gross")


def publisher_counts(films: DataFrame, games: DataFrame) -> DataFrame:
    """Count film adaptations and best-selling games per publisher."""
    publisher_dfs = [
        df.selectExpr("game_publisher").filter("game_publisher IS NOT NULL")
        for df in (films, games)
    ]
    return count_per_key_by_table(
        dict(zip(("film_count", "game_count"), publisher_dfs))
    )


def cleaned_publisher_counts(films: DataFrame, games: DataFrame) -> DataFrame:
    """Like :func:`publisher_counts`, but merge names that differ only in case or whitespace."""
    spellings = publisher_counts(films, games).selectExpr(
        "*", f"{normalize_company_name('game_publisher')} AS publisher_key"
    )
    merged = aggregate(
        spellings,
        ["publisher_key"],
        f"{most_frequent('game_publisher', 'film_count + game_count')} AS usual_spelling",
        "count_if(publisher_key != '') AS spelling_count",
        "sum(film_count) AS film_count",
        "sum(game_count) AS game_count",
    )
    return merged.filter("spelling_count > 0")


def units_by_adaptation(games: DataFrame) -> DataFrame:
    """Sum units sold per title and adaptation status, adding each title's total and ascending rank by that total."""
    titled_games = games.filter("title IS NOT NULL")
    units = aggregate(
        titled_games, ["title", "movie_status"], "sum(units_sold) AS units_sold"
    )
    totals = aggregate(titled_games, ["title"], "sum(units_sold) AS title_units")
    ranked = number_rows(
        totals, [asc_nulls_last("title_units"), "title"], "title_position"
    )
    joined = lookup(
        units,
        LookupSpec.by(ranked, "title"),
        spread_by="movie_status",
        like=titled_games,
    )
    return joined.selectExpr(*units.columns, "title_units", "title_position")


def era_boundaries(films: DataFrame) -> DataFrame:
    """Return the date range and film count of each era, splitting films by position in release order.

    Films that share a boundary date belong to both eras. Only the daily counts are sorted, not individual films.
    """
    daily_counts = aggregate(
        films.filter("rel_date IS NOT NULL"), ["rel_date"], "count(*) AS films"
    ).selectExpr(
        "*",
        "sum(films) OVER (ORDER BY rel_date) AS through",
        "sum(films) OVER () AS total",
    )
    bounds = [
        "0L",
        *(
            f"total * {end.numerator} DIV {end.denominator}"
            for end in ERA_END_FRACTIONS.values()
        ),
    ]
    era_structs = ", ".join(
        f"struct('{era}' AS era, greatest(through - films, {start}) < least(through, {stop}) AS holds_day)"
        for era, start, stop in zip(ERA_END_FRACTIONS, bounds, bounds[1:])
    )
    era_days = daily_counts.selectExpr("*", f"inline(array({era_structs}))").filter(
        "holds_day"
    )
    agg_exprs = (
        "sum(films) AS film_count",
        "min(rel_date) AS first_date",
        "max(rel_date) AS last_date",
    )
    return aggregate(era_days, ["era"], *agg_exprs)


def era_gross_summary(films: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and box plot statistics of box office gross for each non-empty era."""
    eras = era_boundaries(films).collect()
    gross_exprs = dict.fromkeys(ERA_END_FRACTIONS, "NULL") | {
        row.era: f"IF({is_between('rel_date', row.first_date, row.last_date)}, world_gross, NULL)"
        for row in eras
    }
    stats = describe(films, gross_exprs).selectExpr(
        "column_name AS era",
        "mean AS mean_gross",
        "sd AS sd_gross",
        "min_value AS min_gross",
        "q1 AS q1_gross",
        "median AS median_gross",
        "q3 AS q3_gross",
        "max_value AS max_gross",
    )
    schema = "era string, film_count bigint, first_date date, last_date date"
    return small_frame(films.sparkSession, eras, schema).join(stats, "era")


def score_correlations(films: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the two review scores and box office gross."""
    pairs = [
        ("critic_score", "world_gross"),
        ("panel_score", "world_gross"),
        ("critic_score", "panel_score"),
    ]
    return pair_correlations(films, pairs)


def score_histogram(films: DataFrame) -> DataFrame:
    """Return a histogram of critic scores with ten right-closed bins."""
    return histogram(films, "critic_score", **SCORE_BINS).selectExpr(
        "int(bin_low) AS bin_low",
        "int(bin_high) AS bin_high",
        "row_count AS film_count",
        "density",
    )


def release_months(films: DataFrame, games: DataFrame) -> DataFrame:
    """Count film and game releases in each of the twelve months. Only exact English month names are counted."""
    months_expr = array_literal(MONTH_NAMES)
    month_dfs = [
        df.filter(is_in("rel_month", MONTH_NAMES)).selectExpr("rel_month AS month_name")
        for df in (films, games)
    ]
    all_months = films.sparkSession.sql(f"SELECT explode({months_expr}) AS month_name")
    counts = count_per_key_by_table(
        dict(zip(("film_count", "game_count"), month_dfs)), all_months
    )
    return counts.selectExpr(
        f"int(array_position({months_expr}, month_name)) AS month_no", "*"
    )


def upcoming_by_distributor(upcoming: DataFrame) -> DataFrame:
    """Count announced films, series and other projects per distributor."""
    film_count = "count_if(adaptation_format = 'Film')"
    series_count = "count_if(adaptation_format = 'TV Series')"
    return aggregate(
        upcoming.filter("distributor IS NOT NULL"),
        ["distributor"],
        f"{film_count} AS film_count",
        f"{series_count} AS series_count",
        f"count(*) - {film_count} - {series_count} AS other_count",
        "count(*) AS total_count",
    )


def headline_findings(
    films: DataFrame,
    games: DataFrame,
    publishers: DataFrame,
    months: DataFrame,
    distributors: DataFrame,
) -> DataFrame:
    """Return the report's nine findings: six top-ranked labels with their values, and three critic score statistics.

    The last three arguments are the results of :func:`publisher_counts`, :func:`release_months` and
    :func:`upcoming_by_distributor`.
    """
    status_units = aggregate(
        games.filter("movie_status IS NOT NULL"),
        ["movie_status"],
        "sum(units_sold) AS units",
    )
    ranking_specs = {
        "top_film_publisher": (publishers, "game_publisher", "nullif(film_count, 0)"),
        "top_game_publisher": (publishers, "game_publisher", "nullif(game_count, 0)"),
        "top_film_month": (months, "month_name", "nullif(film_count, 0)"),
        "top_game_month": (months, "month_name", "nullif(game_count, 0)"),
        "top_upcoming_distributor": (distributors, "distributor", "total_count"),
        "top_status_by_units": (status_units, "movie_status", "units"),
    }
    candidates = union_all(
        df.selectExpr(
            f"'{finding}' AS finding", f"{label} AS label", f"{metric} AS figure"
        )
        for finding, (df, label, metric) in ranking_specs.items()
    )
    finding_keys = films.sparkSession.sql(
        f"SELECT explode({array_literal(ranking_specs)}) AS finding"
    )
    top_label = (
        f"{most_frequent('label', 'figure')} FILTER (WHERE figure IS NOT NULL) AS label"
    )
    top_rows = aggregate(
        union_all([candidates, finding_keys]),
        ["finding"],
        top_label,
        "double(max(figure)) AS value",
    )
    score = finite_or_null("critic_score")
    moments = films.selectExpr(
        f"round(avg({score}), 2) AS mean", f"round(stddev_samp({score}), 2) AS sd"
    )
    correlation = pair_correlations(films, [("critic_score", "world_gross")])
    return union_all(
        [
            top_rows,
            moments.selectExpr(
                "stack(2, 'score_mean', mean, 'score_sd', sd) AS (finding, value)"
            ),
            correlation.selectExpr(
                "'score_gross_correlation' AS finding", "correlation AS value"
            ),
        ]
    )
