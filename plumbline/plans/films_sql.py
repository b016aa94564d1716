"""DuckDB SQL for the deterministic film queries, run against views named after the raw tables."""

FILM_GROSS_BUBBLES = """
SELECT line_no, title, distributor, rel_date, world_gross, world_gross * 3e-7 AS bubble_size
FROM game_films WHERE rel_date IS NOT NULL AND isfinite(world_gross)"""

FILM_SCORE_POINTS = """
SELECT line_no, title, critic_score, world_gross
FROM game_films WHERE isfinite(critic_score) AND isfinite(world_gross)"""

PUBLISHER_TITLE_COUNTS = """
SELECT game_publisher, coalesce(films, 0) AS film_count, coalesce(games, 0) AS game_count
FROM (SELECT game_publisher, count(*) AS films FROM game_films GROUP BY 1)
FULL JOIN (SELECT game_publisher, count(*) AS games FROM top_games GROUP BY 1) USING (game_publisher)
WHERE game_publisher IS NOT NULL"""

PUBLISHER_TITLE_COUNTS_CLEANED = f"""
SELECT upper(trim(regexp_replace(replace(game_publisher, chr(160), ' '), ' +', ' ', 'g'), ' ')) AS publisher_key,
    first(game_publisher ORDER BY c.film_count + c.game_count DESC, game_publisher) AS usual_spelling,
    count(*) AS spelling_count, sum(film_count)::BIGINT AS film_count, sum(game_count)::BIGINT AS game_count
FROM ({PUBLISHER_TITLE_COUNTS}) c WHERE publisher_key <> '' GROUP BY 1"""

GAME_UNITS_BY_ADAPTATION = """
SELECT *, dense_rank() OVER (ORDER BY title_units NULLS LAST, title) AS title_position FROM (
    SELECT title, movie_status, sum(g.units_sold)::BIGINT AS units_sold,
        (sum(sum(g.units_sold)) OVER (PARTITION BY title))::BIGINT AS title_units
    FROM top_games g WHERE title IS NOT NULL GROUP BY 1, 2)"""

ERA_GROSS_SUMMARY = """
WITH era_dates AS (
    SELECT DISTINCT rel_date,
        CASE WHEN place <= 10 * n // 42 THEN '90s' WHEN place <= 28 * n // 42 THEN '2000s' ELSE '2010s' END AS era
    FROM (SELECT rel_date, row_number() OVER (ORDER BY rel_date) AS place, count(*) OVER () AS n
          FROM game_films WHERE rel_date IS NOT NULL))
SELECT era, count(*) AS film_count, min(rel_date) AS first_date, max(rel_date) AS last_date, avg(gross) AS mean_gross,
    stddev_samp(gross) AS sd_gross, min(gross) AS min_gross, quantile_cont(gross, 0.25) AS q1_gross,
    quantile_cont(gross, 0.5) AS median_gross, quantile_cont(gross, 0.75) AS q3_gross, max(gross) AS max_gross
FROM (SELECT rel_date, IF(isfinite(world_gross), world_gross, NULL) AS gross FROM game_films)
JOIN era_dates USING (rel_date) GROUP BY era"""

SCORE_GROSS_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation
    FROM game_films WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in (
        ("critic_score", "world_gross"),
        ("panel_score", "world_gross"),
        ("critic_score", "panel_score"),
    )
)

CRITIC_SCORE_HISTOGRAM = """
SELECT *, film_count / nullif(10 * sum(film_count) OVER (), 0) AS density FROM (
    SELECT edge::INT AS bin_low, edge::INT + 10 AS bin_high, (
        SELECT count(*) FROM game_films
        WHERE critic_score <= edge + 10 AND (critic_score > edge OR critic_score = 0 AND edge = 0)) AS film_count
    FROM range(0, 100, 10) edges(edge))"""

RELEASE_MONTH_COUNTS = """
SELECT *, (SELECT count(*) FROM game_films WHERE rel_month = month_name) AS film_count,
    (SELECT count(*) FROM top_games WHERE rel_month = month_name) AS game_count
FROM (SELECT n::INT AS month_no, monthname(make_date(2000, n, 1)) AS month_name FROM range(1, 13) months(n))"""

UPCOMING_BY_DISTRIBUTOR = """
SELECT distributor, count(*) FILTER (adaptation_format = 'Film') AS film_count,
    count(*) FILTER (adaptation_format = 'TV Series') AS series_count,
    count(*) FILTER (coalesce(adaptation_format, '') NOT IN ('Film', 'TV Series')) AS other_count,
    count(*) AS total_count
FROM upcoming_adaptations WHERE distributor IS NOT NULL GROUP BY 1"""

INCLUSION_PROBABILITIES = """
WITH members AS (
    SELECT *, IF(design = 'fixed', 20, 20 * count(*) OVER (PARTITION BY design) // 42) AS n
    FROM (SELECT unnest(['fixed', 'scaled']) AS design, line_no, critic_score FROM game_films)
    WHERE isfinite(critic_score)),
factors AS (
    SELECT design, arg_max(factor, critic_score) AS factor FROM (
        SELECT design, critic_score, (n + 1 - rank() OVER (PARTITION BY design ORDER BY critic_score DESC))
            / sum(critic_score) OVER (PARTITION BY design ORDER BY critic_score) AS factor
        FROM members WHERE critic_score > 0)
    WHERE factor * critic_score < 1 GROUP BY design)
SELECT design, line_no, critic_score, IF(critic_score > 0, least(1, factor * critic_score), 0)::DOUBLE AS probability
FROM members LEFT JOIN factors USING (design)"""


def _normalize_words_sql(text: str) -> str:
    return rf"' ' || nullif(trim(regexp_replace(lower({text}), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')), '') || ' '"


GAME_ADAPTATION_MATCHES = f"""
WITH games AS MATERIALIZED (
    SELECT DISTINCT title, game_series, {_normalize_words_sql("coalesce(nullif(game_series, 'None'), title)")} AS name
    FROM top_games),
works AS MATERIALIZED (
    SELECT {_normalize_words_sql("title")} AS words, rel_date, TRUE AS made FROM game_films
    UNION ALL SELECT {_normalize_words_sql("title")}, NULL, FALSE FROM upcoming_adaptations)
SELECT title, game_series, count(*) FILTER (made) AS film_count, count(*) FILTER (NOT made) AS upcoming_count,
    min(rel_date) AS first_film_date,
    CASE WHEN film_count > 0 THEN 'Yes' WHEN upcoming_count > 0 THEN 'Rumored' ELSE 'No' END AS found_status
FROM games LEFT JOIN works ON contains(words, name) GROUP BY 1, 2"""
