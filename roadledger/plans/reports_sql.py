"""The standard reports in DuckDB SQL."""

from roadledger.registry.ledger_sql import EVERY_BAN

REGISTRATIONS_AFTER_YEAR = """
SELECT model, vin, production_year, registration_date, plate
FROM registration JOIN vehicle USING (vin)
WHERE production_year > 2000"""

UNRECOVERED_THEFTS = """
SELECT theft_id, model, place, theft_date
FROM theft JOIN vehicle USING (vin)
WHERE status = 'nenájdené'"""

BANNED_OWNERS = f"""
WITH {EVERY_BAN}
SELECT DISTINCT person_id, first_name, last_name, duration
FROM every_ban JOIN person ON person_id = driver_id
WHERE person_id IN (SELECT owner_id FROM vehicle)"""

VEHICLES_PER_OWNER = """
SELECT person_id, first_name, last_name, count(*) AS vehicle_count
FROM vehicle JOIN person ON person_id = owner_id
GROUP BY ALL"""

OFFICER_THEFT_STATS = """
SELECT person_id, first_name, last_name, count(*) AS theft_count, avg(damage) AS avg_damage
FROM theft JOIN person ON person_id = officer_id
GROUP BY ALL"""

NEVER_FINED = """
SELECT person_id, first_name, last_name
FROM person ANTI JOIN fine ON driver_id = person_id"""

DEPARTMENT_VEHICLE_OWNERS = """
SELECT person_id, first_name, last_name
FROM person SEMI JOIN vehicle ON owner_id = person_id
WHERE person_type = 'policajt' AND department = 'dopravné oddelenie'"""

# The `percentage` and `message` columns, derived from `recovered` and `total`.
RECOVERY_RATE = """100 * recovered / nullif(total, 0) AS percentage,
    CASE WHEN total = 0 THEN 'Žiadne vozidlá neboli ukradnuté' ELSE
        rtrim(rtrim(printf('%.6f', ((1000000000 * recovered // total + 5) // 10) / 1e6), '0'), '.')
        || '% ukradnutých vozidiel bolo nájdených.' END AS message"""

RECOVERED_PERCENTAGE = f"""
SELECT total, recovered, {RECOVERY_RATE}
FROM (SELECT count(*) AS total, count(*) FILTER (status = 'nájdené') AS recovered FROM theft)"""

FIND_VEHICLE_BY_PLATE = """
WITH matched AS (
    SELECT request_id, plate, count(vin) AS matches, min(production_year) AS built,
        min(model) AS name
    FROM (SELECT DISTINCT request_id, plate FROM plate_request)
    LEFT JOIN (SELECT * FROM registration JOIN vehicle USING (vin) WHERE plate <> '') USING (plate)
    GROUP BY ALL)
SELECT request_id, plate,
    CASE matches WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    CASE matches WHEN 1 THEN built END AS production_year,
    CASE matches WHEN 1 THEN name END AS model,
    CASE matches WHEN 0 THEN concat('Vozidlo s špz ', plate, ' neexistuje v databázi.')
        WHEN 1 THEN built || ' ' || name END AS message
FROM matched"""

PLATE_INQUIRY = """
SELECT plate, (count(vin) OVER (PARTITION BY plate ORDER BY registration_id))::INTEGER AS match_no,
    CASE count(vin) OVER (PARTITION BY plate) WHEN 0 THEN 'not_found' WHEN 1 THEN 'found'
        ELSE 'ambiguous' END AS status,
    registration_id, registration_date, vin,
    coalesce(production_year || ' ' || model,
        'Vozidlo s špz ' || plate || ' neexistuje v databázi.') AS message
FROM unnest(['TAT813RA', 'BMW46M3E', 'FLAA1', 'FLAA3', 'PREV0Z1']) AS asked(plate)
LEFT JOIN (SELECT * FROM registration JOIN vehicle USING (vin)) USING (plate)"""
