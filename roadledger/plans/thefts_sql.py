"""The theft reports in DuckDB SQL."""

OWNER_AT_THEFT = """
SELECT theft_id, t.vin, theft_date, registration_id, owner_id, plate
FROM theft t LEFT JOIN registration r ON r.vin = t.vin AND registration_date <= theft_date
QUALIFY row_number() OVER (
    PARTITION BY theft_id ORDER BY registration_date DESC, registration_id DESC) = 1"""

REGISTERED_WHILE_MISSING = """
SELECT r.*, theft_id, theft_date
FROM registration r JOIN theft t ON t.vin = r.vin AND theft_date < registration_date
WHERE status = 'nenájdené'
QUALIFY row_number() OVER (
    PARTITION BY registration_id ORDER BY theft_date DESC, theft_id DESC) = 1"""

THEFT_RATE_BY_MODEL = """
SELECT *, (rank() OVER (ORDER BY stolen_per_1000 DESC))::INT AS risk_rank
FROM (
    SELECT model, count(DISTINCT v.vin) AS vehicles, count(DISTINCT t.vin) AS stolen_vehicles,
        count(theft_id) AS thefts, 1000 * stolen_vehicles / vehicles AS stolen_per_1000
    FROM vehicle v LEFT JOIN theft t ON t.vin = v.vin GROUP BY model)"""

RECOVERY_ROLLUP = """
SELECT ['year_type', 'year', 'type', 'total'][grouping(y, kind) + 1] AS grouping_level,
    coalesce(y, 'all') AS theft_year, coalesce(kind, 'all') AS vehicle_type, count(*) AS thefts,
    count(*) FILTER (status = 'nájdené') AS recovered, 100 * recovered / thefts AS percentage,
    sum(damage)::BIGINT AS total_damage
FROM (
    SELECT year(theft_date)::VARCHAR AS y, coalesce(vehicle_type, 'unknown') AS kind, status, damage
    FROM theft LEFT JOIN vehicle USING (vin))
GROUP BY CUBE (y, kind) HAVING thefts > 0"""

THEFT_HOTSPOTS = """
SELECT theft_year, (row_number() OVER (
        PARTITION BY theft_year ORDER BY thefts DESC, total_damage DESC, place))::INT AS place_rank,
    place, thefts, total_damage
FROM (
    SELECT year(theft_date)::INT AS theft_year, lower(trim(place, ' ')) AS place,
        count(*) AS thefts, sum(damage)::BIGINT AS total_damage
    FROM theft GROUP BY ALL)
QUALIFY place_rank <= 10"""
