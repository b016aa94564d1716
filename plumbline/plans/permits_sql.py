"""The permit queries in DuckDB SQL, written for clarity, over views named after the raw tables."""


def us_date_sql(text: str) -> str:
    return f"IF(regexp_full_match({text}, '\\d\\d?/\\d\\d?/\\d{{4}}'), try_strptime({text}, '%m/%d/%Y')::DATE, NULL)"


def iso_date_sql(text: str) -> str:
    return f"IF(regexp_full_match({text}, '\\d{{4}}-\\d\\d-\\d\\d'), try_strptime({text}, '%Y-%m-%d')::DATE, NULL)"


def _snapshot(table: str) -> str:
    return f"""
    SELECT date_id, full_date AS month_start, m.* EXCLUDE (report_year, month_name)
    FROM {table} m
    JOIN calendar ON year(full_date) = report_year AND lower(monthname(full_date)) = lower(trim(month_name, ' '))
    WHERE day(full_date) = 1"""


def contractor_types_sql(permits_table: str) -> str:
    return f"""
    SELECT contractor_name,
        CASE WHEN application_type = 'Building Permit' THEN 'General'
             WHEN application_type IN ('Mechanical Permit', 'Fire Permit', 'Demolition Permit')
             THEN replace(application_type, ' Permit', '')
             ELSE application_type END AS contractor_type
    FROM {permits_table} WHERE contractor_name IS NOT NULL GROUP BY contractor_name, application_type
    QUALIFY row_number() OVER (PARTITION BY contractor_name ORDER BY count(*) DESC, application_type NULLS LAST) = 1"""


def _open_contractors_sql(permits_table: str) -> str:
    return f"""
    SELECT min(line_no) AS line_no, contractor_name, contractor_address, count(*) AS curr_permits
    FROM {permits_table} WHERE application_status <> 'Closed' GROUP BY contractor_name, contractor_address"""


def _applicants_sql(permits_table: str, plans_table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT 'permit' AS source, line_no, property_owner_name AS owner_name, permit_address AS address,
            parcel_number, plan_review_type AS applicant_type, NULL::BIGINT AS curr_plan_permits
        FROM {permits_table}
        UNION ALL
        SELECT 'planning', line_no, applicant, address, parcel_id, NULL,
            (SELECT count(*) FROM {plans_table} o WHERE o.applicant = g.applicant AND o.address = g.address)
        FROM {plans_table} g)
    QUALIFY owner_name || address || parcel_number IS NULL
        OR row_number() OVER (PARTITION BY owner_name, address, parcel_number ORDER BY source, line_no) = 1"""


def _locations_sql(permits_table: str) -> str:
    return f"""
    SELECT line_no, parcel_number, permit_address AS address, district AS commissioner_district,
        mainstreet_district, neighborhood
    FROM {permits_table}
    QUALIFY line_no = IF(parcel_number || permit_address IS NULL,
        min(line_no) OVER (PARTITION BY parcel_number, permit_address, district, mainstreet_district, neighborhood),
        min(line_no) OVER (PARTITION BY parcel_number, permit_address))"""


def _scd2_history_sql(snapshots_sql: str, key: str, value: str) -> str:
    return f"""
    , changes AS (
        SELECT * FROM ({snapshots_sql}) WINDOW w AS (PARTITION BY {key} ORDER BY file_date)
        QUALIFY lag(file_date) OVER w IS NULL OR lag({value}) OVER w IS DISTINCT FROM {value})
    SELECT {key}, (row_number() OVER w)::INT AS version_no, {value}, file_date AS valid_from,
        lead(file_date) OVER w AS valid_to, lead(file_date) OVER w IS NULL AS is_active
    FROM changes WINDOW w AS (PARTITION BY {key} ORDER BY file_date)"""


WITH_STAGING = f"""
WITH permits AS (
    SELECT * REPLACE ({us_date_sql("processed_date")} AS processed_date, {us_date_sql("issue_permit_date")} AS issue_permit_date),
        nullif(regexp_extract(trim(commissioner_district, ' '), '^[0-9]{{1,9}}$'), '')::INT AS district
    FROM permit_applications r WHERE {us_date_sql("r.processed_date")} >= DATE '2022-01-01'),
plans AS (
    SELECT * REPLACE ({iso_date_sql("application_date")} AS application_date, {iso_date_sql("approval_date")} AS approval_date,
        {iso_date_sql("last_action_date")} AS last_action_date)
    FROM planning_applications r WHERE {iso_date_sql("r.application_date")} >= DATE '2022-01-01'),
early_permits AS (FROM permits WHERE file_date <= DATE '2023-04-10'),
late_permits AS (FROM permits WHERE file_date > DATE '2023-04-10'),
early_plans AS (FROM plans WHERE file_date <= DATE '2023-04-10'),
late_plans AS (FROM plans WHERE file_date > DATE '2023-04-10'),
first_permits AS (
    SELECT row_number() OVER (ORDER BY permit_number NULLS LAST) AS permit_id, *
    FROM (SELECT DISTINCT ON (permit_number) * FROM permits ORDER BY line_no)),
first_plans AS (
    SELECT row_number() OVER (ORDER BY application_number DESC NULLS FIRST) AS plan_app_id, *
    FROM (SELECT DISTINCT ON (application_number) * FROM plans ORDER BY line_no)),
first_addresses AS (SELECT DISTINCT ON (permit_address) * FROM permits ORDER BY line_no),
first_owners AS (
    SELECT DISTINCT ON (owner_key) upper(trim(property_owner_name, ' ')) AS owner_key, * FROM permits ORDER BY line_no),
calendar AS (
    SELECT n::INT + 1 AS date_id, DATE '2019-01-01' + n::INT AS full_date, strftime(full_date, '%Y-%m') AS year_month
    FROM range(2192) days(n))
"""

_LOAD_TIME = "TIMESTAMP '2024-04-10 00:00:00'"

PERMIT_STAGING = f"{WITH_STAGING} SELECT * EXCLUDE (file_date, district), {_LOAD_TIME} AS update_timestamp FROM permits"

PLANNING_STAGING = f"""{WITH_STAGING}
SELECT * EXCLUDE (file_date) RENAME (parcel_id AS parcel_name), {_LOAD_TIME} AS update_timestamp FROM plans"""

STAGED_CATEGORY_VALUES = f"""{WITH_STAGING}
SELECT column_name, value, count(*) AS row_count, min(line_no) AS first_line_no
FROM permits UNPIVOT INCLUDE NULLS (value FOR column_name IN (plan_review_type, application_status, application_type))
GROUP BY ALL"""

EXPORT_VALUE_VIOLATIONS = f"""
WITH cells AS (
    SELECT 'permit' AS source, line_no, column_name, value
    FROM permit_applications UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, file_date, square_footage, estimated_cost))))
    UNION ALL
    SELECT 'planning', line_no, column_name, value
    FROM planning_applications UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (line_no, file_date)))))
SELECT source, line_no, column_name, CASE
    WHEN value IS NULL THEN IF(column_name IN ('processed_date', 'application_date'), 'missing_date', NULL)
    WHEN column_name LIKE '%_date'
        AND IF(source = 'permit', {us_date_sql("value")}, {iso_date_sql("value")}) IS NULL THEN 'bad_date'
    WHEN source = 'permit' AND column_name = 'commissioner_district'
        AND NOT regexp_full_match(value, ' *[0-9]{{0,9}} *') THEN 'bad_integer'
    WHEN length(value) > CASE
        WHEN column_name IN ('application_number', 'application_type', 'plan_review_type', 'neighborhood',
            'application_status') THEN 100
        WHEN column_name = 'mainstreet_district' THEN 255
        WHEN column_name IN ('project_name', 'application_description') THEN 500
        WHEN column_name IN ('permit_address', 'address', 'contractor_address', 'parcel_number', 'parcel_id') THEN 1000
        WHEN column_name IN ('permit_number', 'property_owner_name', 'contractor_name', 'applicant',
            'application_name') THEN 2000 END THEN 'too_long'
    END AS rule, length(value)::INT AS value_length
FROM cells WHERE rule IS NOT NULL"""


def _duplicate_keys_sql(
    name: str, raw_table: str, staging_table: str, *key: str
) -> str:
    key_cols = ", ".join(
        f"{col} AS part_{i}"
        for i, col in zip((1, 2, 3), (*key, "NULL::VARCHAR", "NULL::VARCHAR"))
    )
    return f"""
    SELECT '{name}' AS key_name, {key_cols}, count(*) AS row_count, count(DISTINCT content) AS version_count,
        min(line_no) AS first_line_no
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (line_no, file_date))) AS content FROM {raw_table})
    WHERE line_no IN (SELECT line_no FROM {staging_table}) AND {" || ".join(key)} IS NOT NULL
    GROUP BY {", ".join(key)} HAVING count(*) > 1"""


DUPLICATE_KEY_REPORT = WITH_STAGING + " UNION ALL ".join(
    [
        _duplicate_keys_sql(
            "permit", "permit_applications", "permits", "permit_number"
        ),
        _duplicate_keys_sql(
            "application", "planning_applications", "plans", "application_number"
        ),
        _duplicate_keys_sql(
            "location",
            "permit_applications",
            "permits",
            "parcel_number",
            "permit_address",
        ),
        _duplicate_keys_sql(
            "applicant",
            "permit_applications",
            "permits",
            "property_owner_name",
            "permit_address",
            "parcel_number",
        ),
    ]
)

ORPHAN_REFERENCE_REPORT = f"""{WITH_STAGING}
, dates AS (
    SELECT column_name, day, line_no FROM permits UNPIVOT (day FOR column_name IN (processed_date, issue_permit_date))
    UNION ALL
    SELECT column_name, day, line_no
    FROM plans UNPIVOT (day FOR column_name IN (application_date, approval_date, last_action_date)))
SELECT column_name, missing_value, count(*) AS row_count, min(line_no) AS first_line_no FROM (
    SELECT column_name, day::VARCHAR AS missing_value, line_no FROM dates ANTI JOIN calendar ON day = full_date
    UNION ALL
    SELECT 'contractor_name', contractor_name, line_no
    FROM permits ANTI JOIN (FROM permits WHERE application_status <> 'Closed') USING (contractor_name)
    UNION ALL
    SELECT 'address', address, line_no FROM plans ANTI JOIN permits ON address = permit_address)
WHERE missing_value IS NOT NULL GROUP BY ALL"""

AMBIGUOUS_DIMENSION_MATCHES = f"""{WITH_STAGING}
, locations AS ({_locations_sql("permits")}), applicants AS ({_applicants_sql("permits", "plans")})
, contractors AS ({_open_contractors_sql("permits")})
SELECT *,
    greatest(location_matches, 1) * greatest(applicant_matches, 1) * greatest(contractor_matches, 1) AS joined_rows
FROM (
    SELECT line_no, permit_number,
        (SELECT count(*) FROM locations WHERE address = p.permit_address) AS location_matches,
        (SELECT count(*) FROM applicants
         WHERE upper(trim(owner_name, ' ')) = upper(trim(p.property_owner_name, ' '))) AS applicant_matches,
        (SELECT count(*) FROM contractors c WHERE c.contractor_name = p.contractor_name) AS contractor_matches
    FROM permits p)
WHERE joined_rows > 1"""

_CONTRACTOR_ID = "row_number() OVER (ORDER BY line_no)"
_APPLICANT_ID = "row_number() OVER (ORDER BY line_no, source)"

APPLICANT_DIMENSION = f"""{WITH_STAGING}
SELECT {_APPLICANT_ID} AS applicant_id, *, TRUE AS is_active, {_LOAD_TIME} AS valid_from
FROM ({_applicants_sql("permits", "plans")})"""

APPLICANT_DIMENSION_UPSERT = f"""{WITH_STAGING}
, known AS (SELECT {_APPLICANT_ID} AS applicant_id, * FROM ({_applicants_sql("early_permits", "early_plans")}))
, later AS ({_applicants_sql("late_permits", "late_plans")})
SELECT k.* REPLACE (
        IF(l.source = 'permit', l.applicant_type, k.applicant_type) AS applicant_type,
        IF(l.source = 'planning', l.curr_plan_permits, k.curr_plan_permits) AS curr_plan_permits),
    TRUE AS is_active, IF(l.source IS NULL, TIMESTAMP '2023-04-10', {_LOAD_TIME}) AS valid_from
FROM known k LEFT JOIN later l USING (owner_name, address, parcel_number)
UNION ALL
SELECT (SELECT count(*) FROM known) + {_APPLICANT_ID}, *, TRUE, {_LOAD_TIME}
FROM later ANTI JOIN known USING (owner_name, address, parcel_number)"""

APPLICANT_TYPE_HISTORY = WITH_STAGING + _scd2_history_sql(
    """SELECT DISTINCT ON (owner_name, address, parcel_number, file_date) property_owner_name AS owner_name,
        permit_address AS address, parcel_number, file_date, plan_review_type AS applicant_type
    FROM permits WHERE property_owner_name || permit_address || parcel_number IS NOT NULL ORDER BY line_no""",
    "owner_name, address, parcel_number",
    "applicant_type",
)

CONTRACTOR_DIMENSION = f"""{WITH_STAGING}
SELECT {_CONTRACTOR_ID} AS contractor_id, line_no, contractor_name, contractor_address,
    IF(contractor_name IS NULL, 'Default Type', t.contractor_type) AS contractor_type, curr_permits,
    TRUE AS is_active, DATE '2024-04-10' AS valid_from, NULL::DATE AS valid_to
FROM ({_open_contractors_sql("permits")}) LEFT JOIN ({contractor_types_sql("permits")}) t USING (contractor_name)"""

CONTRACTOR_DIMENSION_UPSERT = f"""{WITH_STAGING}
, known AS (SELECT {_CONTRACTOR_ID} AS contractor_id, * FROM ({_open_contractors_sql("early_permits")}))
, later AS ({_open_contractors_sql("late_permits")})
, merged AS (
    SELECT k.* REPLACE (coalesce(l.curr_permits, k.curr_permits) AS curr_permits),
        IF(l.line_no IS NULL, DATE '2023-04-10', DATE '2024-04-10') AS valid_from,
        IF(l.curr_permits <> k.curr_permits, DATE '2024-04-10', NULL) AS valid_to
    FROM known k LEFT JOIN later l USING (contractor_name, contractor_address)
    UNION ALL
    SELECT (SELECT count(*) FROM known) + {_CONTRACTOR_ID}, *, DATE '2024-04-10', NULL
    FROM later ANTI JOIN known USING (contractor_name, contractor_address))
SELECT contractor_id, line_no, m.contractor_name, contractor_address,
    CASE WHEN m.contractor_name IS NULL THEN 'Default Type'
         WHEN l.contractor_name IS NULL THEN e.contractor_type ELSE l.contractor_type END AS contractor_type,
    curr_permits, TRUE AS is_active, valid_from, valid_to
FROM merged m
LEFT JOIN ({contractor_types_sql("early_permits")}) e ON e.contractor_name = m.contractor_name
LEFT JOIN ({contractor_types_sql("late_permits")}) l ON l.contractor_name = m.contractor_name"""

CONTRACTOR_COUNT_HISTORY = WITH_STAGING + _scd2_history_sql(
    """SELECT contractor_name, contractor_address, file_date, count(*) AS curr_permits FROM permits
    WHERE application_status <> 'Closed' AND contractor_name || contractor_address IS NOT NULL GROUP BY ALL""",
    "contractor_name, contractor_address",
    "curr_permits",
)

LOCATION_DIMENSION = f"""{WITH_STAGING}
SELECT row_number() OVER (ORDER BY line_no) AS location_id, * FROM ({_locations_sql("permits")})"""

LOCATION_DIMENSION_APPEND = f"""{WITH_STAGING}
, known AS ({_locations_sql("early_permits")}), later AS ({_locations_sql("late_permits")})
SELECT row_number() OVER (ORDER BY load_no, line_no) AS location_id, * FROM (
    SELECT 1 AS load_no, * FROM known
    UNION ALL SELECT 2, * FROM later ANTI JOIN known USING (parcel_number, address))"""

PERMIT_FACT = f"""{WITH_STAGING}
SELECT permit_id, p.permit_number, p.application_type, p.plan_review_type, p.project_name, p.neighborhood,
    p.permit_address, a.line_no AS location_line_no, o.line_no AS applicant_line_no,
    o.property_owner_name AS applicant_name, c.line_no AS contractor_line_no, c.contractor_name,
    p.square_footage, p.estimated_cost, p.application_status
FROM first_permits p
LEFT JOIN first_addresses a ON a.permit_address = p.permit_address
LEFT JOIN first_owners o ON owner_key = upper(trim(p.property_owner_name, ' '))
LEFT JOIN (
    SELECT contractor_name, min(line_no) AS line_no FROM permits WHERE application_status <> 'Closed' GROUP BY 1) c
    ON c.contractor_name = p.contractor_name"""

PLANNING_FACT = f"""{WITH_STAGING}
SELECT plan_app_id, application_number, applicant, d.source AS applicant_source, d.line_no AS applicant_line_no,
    application_name, a.line_no AS location_line_no, g.neighborhood, g.address, g.application_status,
    application_description
FROM first_plans g
LEFT JOIN first_addresses a ON a.permit_address = g.address
LEFT JOIN (SELECT DISTINCT ON (owner_name) * FROM ({_applicants_sql("permits", "plans")}) ORDER BY source, line_no) d
    ON d.owner_name = g.applicant"""

PERMIT_DATE_BRIDGE = f"""{WITH_STAGING}
SELECT p.line_no, permit_id, p.processed_date, a.date_id AS processed_date_id, p.issue_permit_date AS issue_date,
    b.date_id AS issue_date_id, (p.issue_permit_date - p.processed_date)::INT AS days_to_issue,
    a.year_month AS processed_year_month, b.year_month AS issue_year_month
FROM permits p LEFT JOIN first_permits USING (permit_number)
LEFT JOIN calendar a ON a.full_date = p.processed_date LEFT JOIN calendar b ON b.full_date = p.issue_permit_date"""

PLANNING_DATE_BRIDGE = f"""{WITH_STAGING}
SELECT g.line_no, plan_app_id, g.application_date, a.date_id AS application_date_id, g.approval_date,
    b.date_id AS approval_date_id, g.last_action_date, c.date_id AS last_action_date_id,
    a.year_month AS application_year_month, b.year_month AS approval_year_month, c.year_month AS last_action_year_month
FROM plans g LEFT JOIN first_plans USING (application_number)
LEFT JOIN calendar a ON a.full_date = g.application_date LEFT JOIN calendar b ON b.full_date = g.approval_date
LEFT JOIN calendar c ON c.full_date = g.last_action_date"""

PERMITS_BY_DATE = f"""{WITH_STAGING}
SELECT date_id, full_date, (SELECT count(*) FROM permits WHERE processed_date = full_date) AS total_permits,
    (SELECT count(*) FROM plans WHERE application_date = full_date) AS total_planning_permits
FROM calendar"""

CALENDAR_ACTIVITY = f"""
SELECT date_id, full_date, dayname(full_date) AS day_of_week, day(full_date)::INT AS day_of_month,
    month(full_date)::INT AS month, monthname(full_date) AS month_name, quarter(full_date)::INT AS quarter,
    year(full_date)::INT AS year, strftime(full_date, '%Y-%m') AS year_month,
    year(full_date) || '-Q' || quarter(full_date) AS year_quarter, total_permits, total_planning_permits
FROM ({PERMITS_BY_DATE})"""

PERMITS_BY_LOCATION = f"""
WITH permit_fact AS ({PERMIT_FACT}), planning_fact AS ({PLANNING_FACT})
SELECT line_no, parcel_number, address,
    (SELECT count(*) FROM permit_fact WHERE location_line_no = line_no) AS total_permits,
    (SELECT count(*) FROM planning_fact WHERE location_line_no = line_no) AS total_planning_permits
FROM ({LOCATION_DIMENSION})"""

HOUSING_SNAPSHOT = WITH_STAGING + _snapshot("housing_months")

WORKFORCE_SNAPSHOT = WITH_STAGING + _snapshot("workforce_months")

RENAMED_PERMITS = f"""{WITH_STAGING}
, edits AS (
    SELECT DISTINCT ON (owner_name, address, parcel_number) * FROM applicant_renames
    ORDER BY changed_at DESC, change_id DESC)
SELECT p.line_no, p.permit_number, o.property_owner_name AS old_name,
    IF(change_id IS NULL, old_name, new_name) AS applicant_name, change_id
FROM first_permits p
LEFT JOIN first_owners o ON owner_key = upper(trim(p.property_owner_name, ' '))
LEFT JOIN edits e
    ON e.owner_name = o.property_owner_name AND e.address = o.permit_address AND e.parcel_number = o.parcel_number"""

APPLICANT_RENAME_PROPAGATION = f"""
SELECT * EXCLUDE (change_id), old_name IS DISTINCT FROM applicant_name AS renamed FROM ({RENAMED_PERMITS})"""


def _neighborhood_rank_sql(review_types: str) -> str:
    return f"""{WITH_STAGING}
    SELECT a.neighborhood, count(*) AS total_applications,
        (rank() OVER (ORDER BY count(*) DESC))::INT AS neighborhood_rank
    FROM permits p JOIN first_permits f USING (permit_number)
    JOIN first_addresses a ON a.permit_address = f.permit_address
    WHERE year(p.processed_date) = 2023 AND f.plan_review_type IN ({review_types})
    GROUP BY a.neighborhood"""


_RESIDENTIAL = "'Residential 1/2', 'Residential 3 or more'"

COMMERCIAL_NEIGHBORHOOD_RANK = _neighborhood_rank_sql("'Commercial'")

RESIDENTIAL_NEIGHBORHOOD_RANK = _neighborhood_rank_sql(_RESIDENTIAL)

TOP_CONTRACTOR_TYPES = f"""{WITH_STAGING}
SELECT f.plan_review_type, contractor_type, count(*) AS total_hires,
    (rank() OVER (PARTITION BY f.plan_review_type ORDER BY count(*) DESC))::INT AS type_rank
FROM permits p JOIN first_permits f USING (permit_number)
JOIN ({contractor_types_sql("permits")}) t ON t.contractor_name = f.contractor_name
WHERE year(p.processed_date) = 2023 AND f.plan_review_type IN ('Commercial', {_RESIDENTIAL})
    AND f.contractor_name IN (SELECT contractor_name FROM permits WHERE application_status <> 'Closed')
GROUP BY 1, 2 QUALIFY type_rank <= 10"""

HOUSING_VS_PERMITS = f"""{WITH_STAGING}
SELECT strftime(month_start, '%Y-%m') AS year_month, median_sale_price, num_homes_sold, homes_for_sale,
    (SELECT count(*) FROM permits WHERE processed_date = month_start) AS first_day_permits,
    (SELECT count(*) FROM plans WHERE application_date = month_start) AS first_day_plans,
    (SELECT count(*) FROM permits WHERE date_trunc('month', processed_date) = month_start) AS month_permits,
    (SELECT count(*) FROM plans WHERE date_trunc('month', application_date) = month_start) AS month_plans
FROM ({_snapshot("housing_months")}) WHERE year(month_start) IN (2022, 2023)"""

WORKFORCE_VS_DEVELOPMENT = f"""{WITH_STAGING}
, filed AS (
    SELECT full_date, count(*) AS applications FROM (
        SELECT p.processed_date AS full_date FROM permits p JOIN first_permits f USING (permit_number)
        WHERE f.plan_review_type = 'Commercial'
        UNION ALL SELECT application_date FROM plans WHERE application_number IS NOT NULL)
    GROUP BY 1)
SELECT year_month, sum(applications)::BIGINT AS total_commercial_apps, sum(total_workforce)::BIGINT AS total_workforce
FROM calendar LEFT JOIN filed USING (full_date) LEFT JOIN ({_snapshot("workforce_months")}) USING (date_id)
WHERE year(full_date) IN (2022, 2023) GROUP BY 1"""

TOP_PLANNING_APPLICANTS = f"""
SELECT (row_number() OVER (ORDER BY curr_plan_permits DESC NULLS LAST, source, line_no))::INT AS position,
    source, line_no, owner_name, address, parcel_number, curr_plan_permits
FROM ({APPLICANT_DIMENSION}) QUALIFY position <= 10"""

DAYS_TO_ISSUE_LISTING = f"""{WITH_STAGING}
SELECT row_number() OVER (ORDER BY issue_permit_date - processed_date NULLS LAST, line_no) AS position, line_no,
    permit_number, processed_date, issue_permit_date AS issue_date,
    (issue_permit_date - processed_date)::INT AS days_to_issue
FROM permits"""

DAYS_TO_ISSUE_SPREAD = f"""{WITH_STAGING}
SELECT plan_review_type, strftime(processed_date, '%Y-%m') AS year_month, count(*) AS row_count,
    count(wait) AS issued_count, avg(wait) AS mean_days, min(wait) AS min_days, quantile_cont(wait, 0.25) AS q1_days,
    quantile_cont(wait, 0.5) AS median_days, quantile_cont(wait, 0.75) AS q3_days, max(wait) AS max_days
FROM (SELECT *, (issue_permit_date - processed_date)::INT AS wait FROM permits) GROUP BY 1, 2"""

CUMULATIVE_NEIGHBORHOOD_ACTIVITY = f"""{WITH_STAGING}
, filed AS (
    SELECT neighborhood, year_month, count(is_permit) AS permit_rows, count(is_plan) AS plan_rows FROM (
        SELECT neighborhood, processed_date AS full_date, TRUE AS is_permit, NULL AS is_plan FROM permits
        UNION ALL SELECT neighborhood, application_date, NULL, TRUE FROM plans)
    JOIN calendar USING (full_date) WHERE neighborhood IS NOT NULL GROUP BY 1, 2)
, grid AS (
    SELECT neighborhood, strftime(DATE '2022-01-01' + to_months(unnest(range(36))::INT), '%Y-%m') AS year_month
    FROM (SELECT DISTINCT neighborhood FROM filed))
SELECT neighborhood, year_month, coalesce(permit_rows, 0) AS month_permits, coalesce(plan_rows, 0) AS month_plans,
    (sum(month_permits) OVER w)::BIGINT AS running_permits, (sum(month_plans) OVER w)::BIGINT AS running_plans
FROM grid LEFT JOIN filed USING (neighborhood, year_month)
WINDOW w AS (PARTITION BY neighborhood ORDER BY year_month)"""

DEVELOPMENT_MARKET_CORRELATION = f"""{WITH_STAGING}
, housing AS ({_snapshot("housing_months")}), workforce AS ({_snapshot("workforce_months")})
, months AS (
    SELECT
        (SELECT count(*) FROM permits
         WHERE date_trunc('month', processed_date) = full_date AND plan_review_type = 'Commercial') AS commercial,
        (SELECT count(*) FROM permits
         WHERE date_trunc('month', processed_date) = full_date AND plan_review_type IN ({_RESIDENTIAL})) AS residential,
        (SELECT count(*) FROM plans WHERE date_trunc('month', application_date) = full_date) AS planning,
        (SELECT avg(median_sale_price) FROM housing WHERE month_start = full_date) AS median_sale_price,
        (SELECT avg(num_homes_sold) FROM housing WHERE month_start = full_date) AS num_homes_sold,
        (SELECT avg(homes_for_sale) FROM housing WHERE month_start = full_date) AS homes_for_sale,
        (SELECT avg(total_workforce) FROM workforce WHERE month_start = full_date) AS total_workforce
    FROM calendar WHERE day(full_date) = 1 AND year(full_date) IN (2022, 2023))
SELECT activity, measure, count(y)::INT AS month_count, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM (FROM months UNPIVOT (x FOR activity IN (commercial, residential, planning)))
    UNPIVOT INCLUDE NULLS (y FOR measure IN (median_sale_price, num_homes_sold, homes_for_sale, total_workforce))
GROUP BY ALL"""

PLAN_TO_PERMIT_LEAD_TIME = f"""{WITH_STAGING}
SELECT application_number, address, approval_date, count(permit_number) AS following_permits,
    first(permit_number ORDER BY processed_date, p.line_no) AS first_permit_number,
    min(processed_date) AS first_permit_date, (first_permit_date - approval_date)::INT AS lead_days
FROM first_plans
LEFT JOIN first_permits p ON permit_address = address AND processed_date >= approval_date AND permit_number IS NOT NULL
WHERE application_number IS NOT NULL AND approval_date IS NOT NULL GROUP BY 1, 2, 3"""

_UNLINKED = {
    "date_dimension": (PERMITS_BY_DATE, "1"),
    "applicant_dimension": (APPLICANT_DIMENSION, "1"),
    "contractor_dimension": (CONTRACTOR_DIMENSION, "1"),
    "location_dimension": (LOCATION_DIMENSION, "1"),
    "permit_fact": (
        PERMIT_FACT,
        "location_line_no & applicant_line_no & contractor_line_no",
    ),
    "planning_fact": (PLANNING_FACT, "location_line_no & applicant_line_no"),
    "permit_date_bridge": (
        PERMIT_DATE_BRIDGE,
        "permit_id & processed_date_id & issue_date_id",
    ),
    "planning_date_bridge": (
        PLANNING_DATE_BRIDGE,
        "plan_app_id & application_date_id & approval_date_id & last_action_date_id",
    ),
    "permits_by_date": (PERMITS_BY_DATE, "1"),
    "permits_by_location": (LOCATION_DIMENSION, "1"),
    "housing_snapshot": (HOUSING_SNAPSHOT, "1"),
    "workforce_snapshot": (WORKFORCE_SNAPSHOT, "1"),
}

WAREHOUSE_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count({fk_expr}) AS unlinked_rows,
        0::BIGINT AS orphan_rows, 0::BIGINT AS duplicate_ids FROM ({query})"""
    for name, (query, fk_expr) in _UNLINKED.items()
)

DEVELOPMENT_REPORT = f"""
SELECT 'top_contractor_types' AS question, contractor_type AS label, plan_review_type AS review_type,
    total_hires AS applications, type_rank AS answer_rank, NULL::DECIMAL(18, 2) AS market_value
FROM ({TOP_CONTRACTOR_TYPES})
UNION ALL SELECT 'commercial_neighborhood_rank', neighborhood, NULL, total_applications, neighborhood_rank, NULL
FROM ({COMMERCIAL_NEIGHBORHOOD_RANK})
UNION ALL SELECT 'residential_neighborhood_rank', neighborhood, NULL, total_applications, neighborhood_rank, NULL
FROM ({RESIDENTIAL_NEIGHBORHOOD_RANK})
UNION ALL SELECT 'housing_vs_permits', year_month, NULL, first_day_permits + first_day_plans, NULL, median_sale_price
FROM ({HOUSING_VS_PERMITS})
UNION ALL SELECT 'workforce_vs_development', year_month, NULL, total_commercial_apps, NULL,
    total_workforce::DECIMAL(18, 2)
FROM ({WORKFORCE_VS_DEVELOPMENT})"""

_REPORT_A_YEAR_LATER = DEVELOPMENT_REPORT.replace("= 2023", "= 2024").replace(
    "IN (2022, 2023)", "IN (2023, 2024)"
)

WAREHOUSE_ANSWERS = f"""
SELECT report_date, question,
    row_number() OVER (PARTITION BY report_date, question ORDER BY review_type, answer_rank, label, market_value)
        AS position,
    * EXCLUDE (report_date, question)
FROM (SELECT DATE '2024-04-10' AS report_date, * FROM ({DEVELOPMENT_REPORT})
      UNION ALL SELECT DATE '2025-01-01', * FROM ({_REPORT_A_YEAR_LATER}))
UNION ALL BY NAME
SELECT 'top_planning_applicants' AS question, position, owner_name AS label, curr_plan_permits AS applications, line_no
FROM ({TOP_PLANNING_APPLICANTS})
UNION ALL BY NAME
SELECT 'days_to_issue_listing' AS question, position, permit_number AS label, line_no, days_to_issue
FROM ({DAYS_TO_ISSUE_LISTING})"""

WAREHOUSE_PERMIT_TOTALS = f"""
SELECT (3 - bit_count(grouping(year_quarter, commissioner_district, contractor_type)))::INT AS detail_level,
    year_quarter, commissioner_district, contractor_type, count(*) AS permits,
    count(DISTINCT applicant_line_no) AS applicants,
    sum(estimated_cost) FILTER (isfinite(estimated_cost)) AS total_cost,
    sum(square_footage) FILTER (isfinite(square_footage)) AS total_area
FROM ({PERMIT_FACT}) f
LEFT JOIN (
    SELECT permit_id, year(min(processed_date)) || '-Q' || quarter(min(processed_date)) AS year_quarter
    FROM ({PERMIT_DATE_BRIDGE}) WHERE year(processed_date) <= 2024 GROUP BY permit_id) USING (permit_id)
LEFT JOIN ({LOCATION_DIMENSION}) l ON l.line_no = location_line_no
LEFT JOIN ({CONTRACTOR_DIMENSION}) c ON c.line_no = contractor_line_no
GROUP BY ROLLUP (year_quarter, commissioner_district, contractor_type)"""

WAREHOUSE_LOOKUPS = f"""
WITH permit_fact AS ({PERMIT_FACT}), planning_fact AS ({PLANNING_FACT}),
requests(lookup_kind, lookup_value) AS (
    SELECT 'owner', owner_name FROM applicant_renames UNION SELECT 'address', address FROM applicant_renames
    UNION SELECT 'contractor', contractor_name FROM permit_fact
    WHERE permit_address IN (SELECT address FROM applicant_renames)),
entries(lookup_kind, lookup_value, entry_source, entry_line_no) AS (
    SELECT 'owner', owner_name, source, line_no FROM ({APPLICANT_DIMENSION})
    UNION ALL SELECT 'address', address, 'permit', line_no FROM ({LOCATION_DIMENSION})
    UNION ALL SELECT 'contractor', contractor_name, 'permit', line_no FROM ({CONTRACTOR_DIMENSION})),
links(lookup_kind, entry_source, entry_line_no, fact_source, fact_id, business_number, application_status) AS (
    SELECT unnest(['owner', 'address', 'contractor']), 'permit',
        unnest([applicant_line_no, location_line_no, contractor_line_no]),
        'permit', permit_id, permit_number, application_status
    FROM permit_fact
    UNION ALL
    SELECT unnest(['owner', 'address']), unnest([applicant_source, 'permit']),
        unnest([applicant_line_no, location_line_no]), 'planning', plan_app_id, application_number, application_status
    FROM planning_fact)
SELECT * FROM requests
LEFT JOIN entries USING (lookup_kind, lookup_value) LEFT JOIN links USING (lookup_kind, entry_source, entry_line_no)
WHERE lookup_value IS NOT NULL"""
