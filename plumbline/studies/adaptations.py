"""Identify adaptations of best-selling games by matching against the titles of films and announced projects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.operators.grouping import aggregate, union_all
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.operators.phrases import candidate_phrases, normalize_words

# Sentinel value in the games dataset for a game that is not part of a series.
NO_SERIES = "None"


def adaptation_matches(
    games: DataFrame, films: DataFrame, upcoming: DataFrame
) -> DataFrame:
    """For each distinct game title and series, count the films and announcements whose title contains its name.

    The name is the series, falling back to the title. It must match consecutive whole words, case-insensitively.
    """
    name = f"coalesce(nullif(game_series, '{NO_SERIES}'), title)"
    game_phrases = (
        games.select("title", "game_series")
        .distinct()
        .selectExpr("*", f"{normalize_words(name)} AS phrase")
    )
    adaptations = union_all(
        [
            films.selectExpr("title", "rel_date", "TRUE AS made"),
            upcoming.selectExpr("title", "FALSE AS made"),
        ]
    )
    title_counts = aggregate(
        adaptations,
        [f"{normalize_words('title')} AS words"],
        *(
            "count_if(made) AS films",
            "count_if(NOT made) AS announced",
            "min(rel_date) AS released",
        ),
    )
    matches = aggregate(
        candidate_phrases(title_counts, game_phrases),
        ["phrase"],
        *(
            "sum(films) AS films",
            "sum(announced) AS announced",
            "min(released) AS first_film_date",
        ),
    )
    return lookup(
        game_phrases, LookupSpec.by(matches, "phrase"), spread_by="title"
    ).selectExpr(
        "title",
        "game_series",
        "coalesce(films, 0) AS film_count",
        "coalesce(announced, 0) AS upcoming_count",
        "first_film_date",
        "CASE WHEN films > 0 THEN 'Yes' WHEN announced > 0 THEN 'Rumored' ELSE 'No' END AS found_status",
    )
