"""DuckDB SQL equivalents of the basic extracts and aggregations."""

from roadledger.registry.validation_sql import IS_PLATE, date

ALL_VEHICLES = "SELECT * FROM vehicle"

CONTACT_LIST = """
SELECT person_id, first_name, last_name, address AS postal_address, email FROM person"""

THEFTS_WITH_STATUS = "SELECT * FROM theft WHERE status = 'nájdené'"

SERIOUS_FINES = "SELECT * FROM fine WHERE points > 3 AND points_validity >= 365"

INCOMPLETE_PEOPLE = """
SELECT person_id, person_type, licence_classes, score FROM person
WHERE person_type = 'občan' AND licence_classes IS NULL OR score IS NULL OR score < 0"""

VEHICLES_WITH_OWNERS = """
SELECT person_id, vin, model, first_name, last_name
FROM vehicle JOIN person ON person_id = owner_id"""

VEHICLES_OF_BANNED_OWNERS = """
SELECT person_id, vin, first_name, last_name, count(*) AS bans, max(duration) AS longest_ban
FROM person JOIN vehicle ON owner_id = person_id JOIN ban ON driver_id = person_id
GROUP BY ALL"""

UNREGISTERED_VEHICLES = "SELECT * FROM vehicle ANTI JOIN registration USING (vin)"

STOLEN_VEHICLES = "SELECT * FROM vehicle SEMI JOIN theft USING (vin)"

REGISTRATION_OF_PLATE = """
SELECT request_id, plate, count(r.registration_id) AS matches,
    CASE WHEN matches = 1 THEN min(r.registration_id) END AS registration_id
FROM (SELECT DISTINCT request_id, plate FROM plate_request) LEFT JOIN registration r USING (plate)
GROUP BY request_id, plate"""

BAN_DURATIONS = "SELECT DISTINCT driver_id, duration FROM ban"

FLEET_MIX = """
SELECT vehicle_type, emission_class, roadworthiness, count(*) AS vehicles
FROM vehicle GROUP BY ALL"""

DAMAGE_BY_PLACE = """
SELECT place, status, count(*) AS theft_count, avg(damage) AS avg_damage FROM theft GROUP BY ALL"""

THEFT_TOTAL = "SELECT count(*) AS total FROM theft"

RECOVERED_TOTAL = """
SELECT count(*) AS total, count(*) FILTER (status = 'nájdené') AS recovered FROM theft"""

WELL_FORMED_REQUESTS = f"""
SELECT DISTINCT request_id, plate, {IS_PLATE} AS well_formed FROM plate_request"""

RECOVERY_BY_VEHICLE = """
SELECT vin, count(theft_id) AS total, count(*) FILTER (status = 'nájdené') AS recovered,
    100 * recovered / nullif(total, 0) AS percentage
FROM vehicle LEFT JOIN theft USING (vin) GROUP BY vin"""

VEHICLE_CAPTIONS = "SELECT vin, production_year || ' ' || model AS caption FROM vehicle"

PENALTY_DELAYS = f"""
SELECT DISTINCT seq, dated AS penalty_date, (received_at::DATE - dated)::INT AS days_late
FROM (SELECT *, {date("penalty_date")} AS dated FROM penalty_feed)"""
