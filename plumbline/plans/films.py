"""Queries on film adaptations of games, best-selling games and upcoming adaptations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.session import run_in_parallel
from plumbline.sources.tables import read_table
from plumbline.studies import films
from plumbline.studies.adaptations import adaptation_matches
from plumbline.studies.film_samples import ScoreSamples, sample_histograms


def _read_films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_films")


def _read_games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "top_games")


def _scaled_samples(spark: SparkSession, samples: ScoreSamples) -> dict[str, DataFrame]:
    return run_in_parallel(
        spark,
        {
            "with_replacement": lambda: samples.with_replacement(("scaled",)),
            "systematic": lambda: samples.systematic(("scaled",)),
        },
    )


def film_gross_bubbles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one point per film for the bubble chart of box office gross over time."""
    return films.gross_bubbles(_read_films(spark, folder))


def film_score_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one point per film for the scatter plot of box office gross against critic score."""
    return films.score_gross_points(_read_films(spark, folder))


def publisher_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count film adaptations and best-selling games by raw publisher name."""
    return films.publisher_counts(
        _read_films(spark, folder), _read_games(spark, folder)
    )


def publisher_title_counts_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Count film adaptations and best-selling games by publisher name, normalized for case and whitespace."""
    return films.cleaned_publisher_counts(
        _read_films(spark, folder), _read_games(spark, folder)
    )


def game_units_by_adaptation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank games by units sold, split by adaptation status."""
    return films.units_by_adaptation(_read_games(spark, folder))


def game_adaptation_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Flag best-selling games with a released or upcoming adaptation by matching film and announcement titles."""
    return adaptation_matches(
        _read_games(spark, folder),
        _read_films(spark, folder),
        read_table(spark, folder, "upcoming_adaptations"),
    )


def era_gross_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of box office gross for three film eras."""
    return films.era_gross_summary(_read_films(spark, folder))


def score_gross_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the two review scores and box office gross."""
    return films.score_correlations(_read_films(spark, folder))


def critic_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a ten-bin histogram of critic scores, with counts and densities."""
    return films.score_histogram(_read_films(spark, folder))


def release_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count film and game releases by calendar month."""
    return films.release_months(_read_films(spark, folder), _read_games(spark, folder))


def upcoming_by_distributor(spark: SparkSession, folder: str) -> DataFrame:
    """Count upcoming adaptations by distributor and format."""
    return films.upcoming_by_distributor(
        read_table(spark, folder, "upcoming_adaptations")
    )


def replicate_sample_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean critic score of 20 random samples at each sample size (4, 8 and 12 films)."""
    return ScoreSamples(_read_films(spark, folder)).replicate_means()


def central_limit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how sample means center on the population mean and vary less as sample size increases."""
    samples = ScoreSamples(_read_films(spark, folder))
    return samples.central_limit_summary(samples.replicate_means())


def sample_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a small and a large exact-size sample of films with replacement."""
    return ScoreSamples(_read_films(spark, folder)).with_replacement()


def inclusion_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each film's inclusion probability, proportional to its critic score and capped at 1."""
    return ScoreSamples(_read_films(spark, folder)).inclusion_probabilities()


def systematic_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a small and a large systematic sample of films, with probability proportional to critic score."""
    return ScoreSamples(_read_films(spark, folder)).systematic()


def sampling_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each score's relative frequency in the population and in both large samples."""
    samples = ScoreSamples(_read_films(spark, folder))
    return samples.score_shares(**_scaled_samples(spark, samples))


def sample_score_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute score histograms for both large samples, showing the systematic sample's bias toward high scores."""
    return sample_histograms(
        **_scaled_samples(spark, ScoreSamples(_read_films(spark, folder)))
    )
