"""Evaluate how well film samples represent the population of critic scores."""

from __future__ import annotations

from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame

from plumbline.functions.literals import literal
from plumbline.functions.numbers import is_finite, safe_divide, right_closed_bin
from plumbline.operators.grouping import aggregate, count_per_key_by_table, union_all
from plumbline.operators.profiling import histogram
from plumbline.operators.sampling import Population, WeightedPopulation
from plumbline.studies.films import SCORE_BINS

# Study settings: 20 replicates at each of three sizes, plus one sample of 20 films or 20/42 of the population.
SEED = 92
REPLICATES = 20
REPLICATE_SIZES = (4, 8, 12)
FIXED_SIZE = 20
SCALED_SHARE = Fraction(20, 42)

DESIGNS = ("fixed", "scaled")


def _sample_sizes(designs: tuple[str, ...], population_size: int) -> dict[str, int]:
    sizes = {"fixed": FIXED_SIZE, "scaled": floor(population_size * SCALED_SHARE)}
    return {design: sizes[design] for design in designs}


class ScoreSamples:
    """Samples of the films that have a critic score. Duplicate rows count as separate population members."""

    def __init__(self, films: DataFrame, seed: int = SEED):
        self.seed = seed
        self.scored = films.filter(is_finite("critic_score")).selectExpr(
            "line_no", "title", "critic_score"
        )
        self.uniform = Population(self.scored, "line_no", seed)
        self.by_score = WeightedPopulation(self.scored.drop("title"), "critic_score")

    def replicate_means(self) -> DataFrame:
        """Return the members and mean score of each replicate sample."""
        return aggregate(
            self.uniform.replicates(REPLICATE_SIZES, REPLICATES),
            ["sample_size", "replicate_no"],
            "sort_array(collect_list(line_no)) AS line_nos",
            "reduce(sort_array(collect_list(critic_score)), 0D, (a, b) -> a + b) / count(*) AS sample_mean",
        )

    def central_limit_summary(self, replicate_means: DataFrame) -> DataFrame:
        """Compare the spread of the replicate means with the theoretical standard error for each sample size."""
        size, mean, sd = self.scored.selectExpr(
            "count(*)", "avg(critic_score)", "stddev_samp(critic_score)"
        ).first()
        bin_expr = right_closed_bin("sample_mean", **SCORE_BINS)
        densities = (
            f"count_if(bin = {n}) / ({SCORE_BINS['width']} * count(*))"
            for n in range(SCORE_BINS["bins"])
        )
        return aggregate(
            replicate_means.filter(f"sample_size < {size}").selectExpr(
                "*", f"{bin_expr} AS bin"
            ),
            ["sample_size"],
            f"double({literal(mean)}) AS population_mean",
            f"double({literal(sd)}) AS population_sd",
            f"{literal(sd)} * sqrt((1 - sample_size / {size}) / sample_size) AS standard_error",
            "sort_array(collect_list(sample_mean)) AS sample_means",
            "avg(sample_mean) AS mean_of_means",
            "stddev_samp(sample_mean) AS sd_of_means",
            f"array({', '.join(densities)}) AS densities",
        )

    def with_replacement(self, designs: tuple[str, ...] = DESIGNS) -> DataFrame:
        """Draw a simple random sample with replacement for each design."""
        return self.uniform.with_replacement(_sample_sizes(designs, self.uniform.size))

    def inclusion_probabilities(self, designs: tuple[str, ...] = DESIGNS) -> DataFrame:
        """Return each film's inclusion probability, proportional to its score, for each design's systematic sample."""
        probabilities = self.by_score.inclusion_probabilities(
            _sample_sizes(designs, self.by_score.size)
        )
        return probabilities.selectExpr(
            "design", "line_no", "critic_score", "probability"
        )

    def systematic(self, designs: tuple[str, ...] = DESIGNS) -> DataFrame:
        """Draw a systematic sample in file order for each design, intentionally weighted toward higher scores."""
        samples = self.by_score.systematic(
            _sample_sizes(designs, self.by_score.size), ["line_no"], self.seed
        )
        return samples.selectExpr(
            "design", "draw_no", "start_point", "line_no", "critic_score", "probability"
        )

    def score_shares(
        self, with_replacement: DataFrame, systematic: DataFrame
    ) -> DataFrame:
        """Compare each score's share of the population with its share of each method's 'scaled' sample."""
        population_size = self.by_score.size
        num_draws = _sample_sizes(DESIGNS, population_size)["scaled"]
        samples = _scaled_scores(with_replacement, systematic)
        counts = count_per_key_by_table(
            {"population_count": self.scored.selectExpr("critic_score"), **samples}
        )
        method_params = {
            "with_replacement": (
                safe_divide(str(num_draws), str(population_size)),
                num_draws,
            ),
            "systematic": (
                self.by_score.probability(num_draws),
                min(num_draws, self.by_score.drawable),
            ),
        }
        method_structs = ", ".join(
            f"struct('{method}' AS method, critic_score, population_count,"
            f" {safe_divide('population_count', str(population_size), 100)} AS population_pct,"
            f" population_count * {expected_per_film} AS expected_count,"
            f" {method} AS sample_count, {safe_divide(method, str(sample_size), 100)} AS sample_pct)"
            for method, (expected_per_film, sample_size) in method_params.items()
        )
        return counts.selectExpr(f"inline(array({method_structs}))")


def sample_histograms(with_replacement: DataFrame, systematic: DataFrame) -> DataFrame:
    """Return the score histogram of each method's 'scaled' sample."""
    return union_all(
        histogram(scores, "critic_score", **SCORE_BINS).selectExpr(
            f"'{method}' AS method",
            "int(bin_low) AS bin_low",
            "int(bin_high) AS bin_high",
            "row_count AS draw_count",
            "density",
        )
        for method, scores in _scaled_scores(with_replacement, systematic).items()
    )


def _scaled_scores(
    with_replacement: DataFrame, systematic: DataFrame
) -> dict[str, DataFrame]:
    samples = {"with_replacement": with_replacement, "systematic": systematic}
    return {
        method: df.filter("design = 'scaled'").selectExpr("critic_score")
        for method, df in samples.items()
    }
