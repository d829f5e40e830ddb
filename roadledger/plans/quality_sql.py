"""Feed data quality checks in DuckDB SQL."""

from roadledger.registry import validation_sql as rules

# Unpivot every feed to one row per string value. A penalty's points and place apply only to fines.
_CELL = """cell AS (
    SELECT DISTINCT * FROM (
        SELECT 'person_feed' AS feed, seq, column_name, value FROM person_feed
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
        UNION ALL SELECT 'vehicle_feed', seq, column_name, value FROM vehicle_feed
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
        UNION ALL SELECT 'registration_feed', seq, column_name, value FROM registration_feed
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
        UNION ALL SELECT 'theft_feed', seq, column_name, value FROM theft_feed
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
        UNION ALL SELECT 'penalty_feed', seq, column_name, value FROM penalty_feed
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
        WHERE column_name NOT IN ('points', 'place')
            OR seq IN (SELECT seq FROM penalty_feed WHERE kind = 'fine')))"""

MISSING_VALUES = f"""
WITH {_CELL}
SELECT feed, seq, column_name FROM cell
WHERE coalesce(value, '') = '' AND column_name NOT IN (
    'licence_classes', 'score', 'badge_number', 'officer_rank', 'department')"""

MALFORMED_BIRTH_NUMBERS = f"""
SELECT DISTINCT 'person_feed' AS feed, seq, 'person_id' AS column_name, person_id AS value
FROM person_feed WHERE person_id <> '' AND NOT {rules.IS_BIRTH_NUMBER}"""

MALFORMED_EMAILS = f"""
SELECT DISTINCT 'person_feed' AS feed, seq, 'email' AS column_name, email AS value
FROM person_feed WHERE email <> '' AND NOT {rules.IS_EMAIL}"""

MALFORMED_VINS = f"""
SELECT DISTINCT 'vehicle_feed' AS feed, seq, 'vin' AS column_name, vin AS value
FROM vehicle_feed WHERE vin <> '' AND NOT {rules.IS_VIN}"""

MALFORMED_PLATES = f"""
SELECT DISTINCT 'registration_feed' AS feed, seq, 'plate' AS column_name, plate AS value
FROM registration_feed WHERE plate <> '' AND NOT {rules.IS_PLATE}"""

MALFORMED_VALUES = " UNION ALL ".join(
    [MALFORMED_BIRTH_NUMBERS, MALFORMED_EMAILS, MALFORMED_VINS, MALFORMED_PLATES]
)

DISALLOWED_VALUES = f"""
WITH {_CELL}
SELECT * FROM cell
WHERE value <> '' AND CASE column_name
    WHEN 'person_type' THEN value NOT IN ('občan', 'policajt')
    WHEN 'status' THEN value NOT IN ('nájdené', 'nenájdené')
    WHEN 'kind' THEN value NOT IN ('fine', 'ban') END"""

BAD_NUMBERS = f"""
WITH {_CELL}
SELECT feed, seq, column_name, value, CASE
    WHEN rounded IS NULL THEN 'not_a_number'
    WHEN abs(rounded) > CASE column_name WHEN 'production_year' THEN 9999 ELSE 9999999999 END
        THEN 'too_many_digits'
    WHEN rounded < 0 AND column_name IN ('damage', 'points', 'duration') THEN 'negative'
    END AS problem
FROM (SELECT *, {rules.number("value")} AS rounded FROM cell)
WHERE column_name IN ('score', 'badge_number', 'production_year', 'damage', 'points', 'duration')
    AND value <> '' AND (column_name, value) <> ('score', 'DEFAULT') AND problem IS NOT NULL"""

NEGATIVE_NUMBERS = (
    f"SELECT * EXCLUDE (problem) FROM ({BAD_NUMBERS}) WHERE problem = 'negative'"
)

OVERSIZED_NUMBERS = f"""
SELECT * EXCLUDE (problem) FROM ({BAD_NUMBERS}) WHERE problem = 'too_many_digits'"""

OVERLONG_VALUES = f"""
WITH {_CELL}
SELECT feed, seq, column_name,
    CASE WHEN column_name IN ('address', 'email', 'place', 'reason') THEN 50
        WHEN column_name IN ('licence_classes', 'department', 'model') THEN 30
        WHEN column_name IN (
            'first_name', 'last_name', 'password', 'vehicle_type', 'colour', 'roadworthiness')
            THEN 20
        WHEN column_name = 'vin' AND feed = 'vehicle_feed' THEN 17
        WHEN column_name = 'status' THEN 14
        WHEN column_name = 'person_id' THEN 11
        WHEN column_name IN ('officer_rank', 'person_type') THEN 10
        WHEN column_name = 'plate' THEN 8
        WHEN column_name = 'emission_class' THEN 6 END AS byte_limit,
    strlen(value)::INT AS byte_length, length(value)::INT AS code_points
FROM cell WHERE byte_length > byte_limit"""

WRONG_SUBTYPES = """
SELECT DISTINCT seq, person_id, person_type, coalesce(badge_number, '') <> '' AS has_badge,
    coalesce(officer_rank, '') <> '' AS has_rank, coalesce(department, '') <> '' AS has_department
FROM person_feed
WHERE person_type = 'policajt' AND NOT (has_badge AND has_rank AND has_department)
    OR person_type = 'občan' AND (has_badge OR has_rank OR has_department)"""

CLASHING_KEYS = f"""
WITH sent AS (
    SELECT 'person_feed' AS feed, seq, 'person_id' AS column_name, person_id AS value,
        person_id IN (SELECT person_id FROM person) AS in_stored
    FROM person_feed WHERE person_id <> ''
    UNION
    SELECT 'vehicle_feed', seq, 'vin', vin, vin IN (SELECT vin FROM vehicle)
    FROM vehicle_feed WHERE vin <> ''
    UNION
    SELECT 'person_feed', seq, 'badge_number', badge::VARCHAR,
        EXISTS (FROM person WHERE badge_number = badge)
    FROM (SELECT seq, {rules.number("badge_number")} AS badge FROM person_feed)
    WHERE abs(badge) <= 9999999999)
SELECT feed, seq, column_name, in_stored,
    min(seq) OVER (PARTITION BY column_name, value) AS first_seq
FROM sent QUALIFY in_stored OR first_seq < seq"""

CLASHING_PRIMARY_KEYS = (
    f"SELECT * FROM ({CLASHING_KEYS}) WHERE column_name <> 'badge_number'"
)

CLASHING_BADGES = f"SELECT * FROM ({CLASHING_KEYS}) WHERE column_name = 'badge_number'"

UNKNOWN_PARENTS = f"""
WITH {_CELL}
SELECT *, EXISTS (FROM person_feed WHERE person_id = value) AS pending FROM cell
WHERE column_name IN ('owner_id', 'officer_id', 'driver_id') AND value <> ''
    AND value NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT *, EXISTS (FROM vehicle_feed WHERE vin = value) FROM cell
WHERE column_name = 'vin' AND feed <> 'vehicle_feed' AND value <> ''
    AND value NOT IN (SELECT vin FROM vehicle)"""

FEED_QUALITY_DAILY = f"""
WITH {rules.CHECKED_PERSON}, {rules.CHECKED_VEHICLE}, {rules.CHECKED_REGISTRATION},
{rules.CHECKED_THEFT}, {rules.CHECKED_PENALTY},
delivery AS (
    SELECT 'person_feed' AS feed, seq, c.received_at, outcome
    FROM person_feed JOIN checked_person c USING (seq)
    UNION ALL SELECT 'vehicle_feed', seq, c.received_at, outcome
    FROM vehicle_feed JOIN checked_vehicle c USING (seq)
    UNION ALL SELECT 'registration_feed', seq, c.received_at, outcome
    FROM registration_feed JOIN checked_registration c USING (seq)
    UNION ALL SELECT 'theft_feed', seq, c.received_at, outcome
    FROM theft_feed JOIN checked_theft c USING (seq)
    UNION ALL SELECT 'penalty_feed', seq, c.received_at, outcome
    FROM penalty_feed JOIN checked_penalty c USING (seq))
SELECT feed, received_at::DATE AS received_on, count(*) AS delivered,
    count(*) - count(DISTINCT seq) AS repeats,
    count(DISTINCT seq) FILTER (outcome = 'invalid') AS invalid_rows,
    count(DISTINCT seq) FILTER (outcome = 'orphan') AS orphan_rows,
    count(DISTINCT seq) FILTER (outcome = 'sound') AS sound_rows,
    100 * (invalid_rows + orphan_rows) / count(DISTINCT seq) AS fault_percentage
FROM delivery GROUP BY feed, received_on"""
