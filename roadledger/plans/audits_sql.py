"""DuckDB reference queries for the audits."""

BIRTH_NUMBER_AUDIT = """
SELECT person_id, birth_date, strftime(birth_date, '%y%m%d') AS expected_start
FROM person WHERE person_id[:6] <> expected_start"""

OFFICER_ROLE_AUDIT = """
WITH record(source_table, record_id, officer_id, concerned) AS (
    SELECT 'registration', registration_id, officer_id, owner_id FROM registration
    UNION ALL SELECT 'theft', theft_id, officer_id, owner_id
    FROM theft LEFT JOIN vehicle USING (vin)
    UNION ALL SELECT 'fine', fine_id, officer_id, driver_id FROM fine
    UNION ALL SELECT 'ban', ban_id, officer_id, driver_id FROM ban)
SELECT source_table, record_id, 'not_an_officer' AS finding, officer_id FROM record
WHERE officer_id NOT IN (SELECT person_id FROM person WHERE person_type = 'policajt')
UNION ALL
SELECT source_table, record_id, 'own_case', officer_id FROM record WHERE officer_id = concerned"""

CHRONOLOGY_AUDIT = """
WITH dated(finding, record_id, event_date, earliest) AS (
    SELECT 'fine_before_birth', fine_id, fine_date, birth_date
    FROM fine JOIN person ON person_id = driver_id
    UNION ALL SELECT 'ban_before_birth', ban_id, ban_date, birth_date
    FROM ban JOIN person ON person_id = driver_id
    UNION ALL SELECT 'registration_before_birth', registration_id, registration_date, birth_date
    FROM registration JOIN person ON person_id = owner_id
    UNION ALL SELECT 'theft_before_registration', theft_id, theft_date,
        (SELECT min(registration_date) FROM registration r WHERE r.vin = theft.vin)
    FROM theft)
SELECT finding, record_id, event_date, (year(earliest) - year(event_date))::INT AS years_early
FROM dated WHERE event_date < earliest
UNION ALL
SELECT 'registration_before_production', registration_id, registration_date,
    (production_year - year(registration_date))::INT
FROM registration JOIN vehicle USING (vin) WHERE year(registration_date) < production_year"""
