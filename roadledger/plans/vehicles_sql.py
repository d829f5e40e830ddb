"""Vehicle histories in DuckDB SQL."""

OWNERSHIP_PERIODS = """
WITH marked AS (
    SELECT *, owner_id IS DISTINCT FROM lag(owner_id) OVER (
        PARTITION BY vin ORDER BY registration_date, registration_id) AS changed
    FROM registration),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY vin ORDER BY registration_date, registration_id)::INT AS period_no
    FROM marked)
SELECT vin, period_no, owner_id, min(registration_date) AS valid_from,
    lead(min(registration_date)) OVER (PARTITION BY vin ORDER BY period_no) AS valid_to,
    count(*) AS registrations
FROM numbered GROUP BY vin, period_no, owner_id"""

VEHICLE_HISTORY = """
SELECT vin,
    (SELECT count(*) FROM registration r WHERE r.vin = v.vin) AS registrations,
    (SELECT count(DISTINCT r.owner_id) FROM registration r WHERE r.vin = v.vin) AS owners,
    (SELECT last(plate ORDER BY registration_date, registration_id) FROM registration r
        WHERE r.vin = v.vin) AS current_plate,
    (SELECT count(*) FROM theft t WHERE t.vin = v.vin) AS thefts,
    (SELECT coalesce(sum(damage), 0)::BIGINT FROM theft t WHERE t.vin = v.vin) AS total_damage,
    (SELECT min(b.theft_date - a.theft_date)::INT FROM theft a JOIN theft b USING (vin)
        WHERE a.vin = v.vin AND a.theft_date < b.theft_date) AS shortest_theft_gap,
    coalesce((SELECT last(status ORDER BY theft_date, theft_id) FROM theft t WHERE t.vin = v.vin)
        = 'nenájdené', false) AS still_missing
FROM vehicle v"""
