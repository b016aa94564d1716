"""Build the chart datasets for the adaptation report from film, game and announcement files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.text import format_dollars
from plumbline.session import checkpoint, run_in_parallel
from plumbline.sources.csv_files import read_exports
from plumbline.sources.store import TableStore
from plumbline.studies import films as charts
from plumbline.studies.film_samples import SEED, ScoreSamples, sample_histograms

_ERA_CAPTION = f"{format_dollars('mean_gross')} AS caption"


def report_adaptations(
    spark: SparkSession, input_folder: str, output_folder: str, seed: int = SEED
) -> DataFrame:
    """Publish one table per chart, replacing the previous report, and return the headline findings."""
    exports = read_exports(
        spark, input_folder, "game_films", "top_games", "upcoming_adaptations"
    )
    checkpointed = run_in_parallel(
        spark, {name: partial(checkpoint, df) for name, df in exports.items()}
    )
    films, games, upcoming = checkpointed.values()
    samples = ScoreSamples(films, seed)
    transaction = TableStore(spark, output_folder).draft(from_empty=True)
    chart_tables = transaction.replace_all(
        {
            "gross_bubbles": lambda: charts.gross_bubbles(films),
            "publisher_counts": lambda: charts.publisher_counts(films, games),
            "units_by_adaptation": lambda: charts.units_by_adaptation(games),
            "era_summary": lambda: charts.era_gross_summary(films).selectExpr(
                "*", _ERA_CAPTION
            ),
            "score_gross_points": lambda: charts.score_gross_points(films),
            "score_histogram": lambda: charts.score_histogram(films),
            "replicate_means": samples.replicate_means,
            "sample_with_replacement": samples.with_replacement,
            "systematic_sample": samples.systematic,
            "release_months": lambda: charts.release_months(films, games),
            "upcoming_by_distributor": lambda: charts.upcoming_by_distributor(upcoming),
        }
    )
    sample_dfs = (
        chart_tables["sample_with_replacement"],
        chart_tables["systematic_sample"],
    )
    count_dfs = (
        chart_tables["publisher_counts"],
        chart_tables["release_months"],
        chart_tables["upcoming_by_distributor"],
    )
    transaction.replace_all(
        {
            "central_limit_summary": lambda: samples.central_limit_summary(
                chart_tables["replicate_means"]
            ),
            "sample_score_shares": lambda: samples.score_shares(*sample_dfs),
            "sample_histograms": lambda: sample_histograms(*sample_dfs),
            "findings": lambda: charts.headline_findings(films, games, *count_dfs),
        }
    )
    return transaction.publish(seed=seed).read("findings")
