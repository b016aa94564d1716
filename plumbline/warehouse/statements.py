"""Spark SQL queries over the warehouse tables, to run as is or use as templates."""

# Each permit is counted in the quarter of its earliest processed date. The grand total is computed separately because
# ROLLUP returns no rows for empty input.
PERMIT_TOTALS_SQL = """
WITH first_days AS (
    SELECT permit_id, min(processed_date) AS full_date FROM permit_date_bridge GROUP BY permit_id
), described AS (
    SELECT year_quarter, commissioner_district, contractor_type, applicant_id,
        IF(abs(estimated_cost) < double('inf'), estimated_cost, NULL) AS cost,
        IF(abs(square_footage) < double('inf'), square_footage, NULL) AS area
    FROM permit_fact
    LEFT JOIN first_days USING (permit_id)
    LEFT JOIN date_dimension USING (full_date)
    LEFT JOIN location_dimension USING (location_id)
    LEFT JOIN contractor_dimension USING (contractor_id)
), by_applicant AS (
    SELECT year_quarter, commissioner_district, contractor_type, applicant_id,
        count(*) AS permits, sum(cost) AS cost, sum(area) AS area
    FROM described GROUP BY ALL
)
SELECT int(3 - bit_count(grouping_id())) AS detail_level, year_quarter, commissioner_district, contractor_type,
    sum(permits) AS permits, count(DISTINCT applicant_id) AS applicants,
    sum(cost) AS total_cost, sum(area) AS total_area
FROM by_applicant GROUP BY year_quarter, ROLLUP (commissioner_district, contractor_type)
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), count(DISTINCT applicant_id),
    sum(estimated_cost) FILTER (WHERE abs(estimated_cost) < double('inf')),
    sum(square_footage) FILTER (WHERE abs(square_footage) < double('inf'))
FROM permit_fact
"""

# Queries for inspecting the tables after a load.
LISTINGS_SQL = """
SELECT * FROM permit_fact WHERE applicant_id IS NOT NULL;
SELECT * FROM planning_fact;
SELECT * FROM permit_date_bridge;
SELECT * FROM planning_date_bridge
"""
