"""The insert validation rules in DuckDB SQL, as common table expressions.

They are written by hand rather than derived from `roadledger.schema`, so the tests compare two
independent implementations. Each `checked_*` CTE has one row per `seq`, with the parsed values in
`*_value` columns and an `outcome`.
"""


def number(text: str) -> str:
    """Return SQL that parses and rounds a number, clamping oversized values to sixteen digits."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN
        CASE WHEN contains({text}, '-') THEN -1 ELSE 1 END * (
            least(TRY_CAST(regexp_extract({text}, '[0-9]+') AS BIGINT), 1000000000000000)
            + regexp_matches({text}, '[.][5-9]')::INT) END"""


def date(text: str) -> str:
    """Return SQL that parses a strict YYYY-MM-DD date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} >= '0001' THEN TRY_CAST({text} AS DATE) END"""


SCORE_TEXT = "CASE WHEN score = 'DEFAULT' THEN '0' ELSE score END"

IS_BIRTH_NUMBER = """regexp_full_match(
    person_id, '[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}')"""
IS_EMAIL = "regexp_full_match(email, '[a-zA-Z0-9.]+@[a-zA-Z]+[.][a-zA-Z]+')"
IS_VIN = "regexp_full_match(vin, '[0-9][A-Z0-9]{10}[0-9]{6}')"
IS_PLATE = """(regexp_full_match(plate, '[A-Z0-9]*[0-9][A-Z0-9]*')
    AND NOT regexp_matches(plate, '[GOQW]'))"""

CHECKED_PERSON = f"""checked_person AS (
    SELECT *, CASE WHEN {IS_BIRTH_NUMBER} AND {IS_EMAIL} AND strlen(email) <= 50
        AND strlen(first_name) BETWEEN 1 AND 20 AND strlen(last_name) BETWEEN 1 AND 20
        AND strlen(address) BETWEEN 1 AND 50 AND strlen(password) BETWEEN 1 AND 20
        AND coalesce(strlen(licence_classes), 0) <= 30 AND birth_value IS NOT NULL
        AND (coalesce(score, '') = '' OR abs(score_value) <= 9999999999)
        AND CASE person_type
            WHEN 'občan' THEN concat(badge_number, officer_rank, department) = ''
            WHEN 'policajt' THEN abs(badge_value) <= 9999999999
                AND strlen(officer_rank) BETWEEN 1 AND 10 AND strlen(department) BETWEEN 1 AND 30
            END
        THEN 'sound' ELSE 'invalid' END AS outcome
    FROM (
        SELECT DISTINCT *, {date("birth_date")} AS birth_value,
            {number(SCORE_TEXT)} AS score_value, {number("badge_number")} AS badge_value
        FROM person_feed))"""

CHECKED_VEHICLE = f"""checked_vehicle AS (
    SELECT *, CASE
        WHEN ({IS_VIN} AND owner_id <> '' AND abs(year_value) <= 9999
            AND strlen(model) BETWEEN 1 AND 30 AND strlen(vehicle_type) BETWEEN 1 AND 20
            AND strlen(colour) BETWEEN 1 AND 20 AND strlen(roadworthiness) BETWEEN 1 AND 20
            AND strlen(emission_class) BETWEEN 1 AND 6) IS NOT TRUE THEN 'invalid'
        WHEN owner_id NOT IN (SELECT person_id FROM person) THEN 'orphan'
        ELSE 'sound' END AS outcome
    FROM (SELECT DISTINCT *, {number("production_year")} AS year_value FROM vehicle_feed))"""

CHECKED_REGISTRATION = f"""checked_registration AS (
    SELECT *, CASE
        WHEN (vin <> '' AND officer_id <> '' AND owner_id <> '' AND date_value IS NOT NULL
            AND {IS_PLATE} AND strlen(plate) <= 8) IS NOT TRUE THEN 'invalid'
        WHEN vin NOT IN (SELECT vin FROM vehicle)
            OR officer_id NOT IN (SELECT person_id FROM person)
            OR owner_id NOT IN (SELECT person_id FROM person) THEN 'orphan'
        ELSE 'sound' END AS outcome
    FROM (SELECT DISTINCT *, {date("registration_date")} AS date_value FROM registration_feed))"""

CHECKED_THEFT = f"""checked_theft AS (
    SELECT *, CASE
        WHEN (vin <> '' AND officer_id <> '' AND date_value IS NOT NULL
            AND strlen(place) BETWEEN 1 AND 50 AND damage_value BETWEEN 0 AND 9999999999
            AND status IN ('nájdené', 'nenájdené')) IS NOT TRUE THEN 'invalid'
        WHEN vin NOT IN (SELECT vin FROM vehicle)
            OR officer_id NOT IN (SELECT person_id FROM person) THEN 'orphan'
        ELSE 'sound' END AS outcome
    FROM (
        SELECT DISTINCT *, {date("theft_date")} AS date_value, {number("damage")} AS damage_value
        FROM theft_feed))"""

CHECKED_PENALTY = f"""checked_penalty AS (
    SELECT *, CASE
        WHEN (driver_id <> '' AND officer_id <> '' AND strlen(reason) BETWEEN 1 AND 50
            AND duration_value BETWEEN 0 AND 9999999999 AND date_value IS NOT NULL
            AND (kind = 'ban' OR kind = 'fine' AND points_value BETWEEN 0 AND 9999999999
                AND strlen(place) BETWEEN 1 AND 50)) IS NOT TRUE THEN 'invalid'
        WHEN driver_id NOT IN (SELECT person_id FROM person)
            OR officer_id NOT IN (SELECT person_id FROM person) THEN 'orphan'
        ELSE 'sound' END AS outcome
    FROM (
        SELECT DISTINCT *, {date("penalty_date")} AS date_value,
            {number("points")} AS points_value, {number("duration")} AS duration_value
        FROM penalty_feed))"""
