"""Plate reports in DuckDB SQL."""

_RANKED = """ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vin ORDER BY registration_date DESC, registration_id DESC) = 1 AS is_latest
    FROM registration)"""

STOLEN_PLATE_WATCHLIST = f"""
WITH {_RANKED}
SELECT theft_id, plate, vin, model, colour, theft_date, bool_or(is_latest) AS is_current
FROM theft JOIN vehicle USING (vin) JOIN ranked USING (vin)
WHERE status = 'nenájdené' GROUP BY ALL"""

PLATE_CONFLICTS = f"""
WITH {_RANKED}
SELECT plate, count(*) AS registrations, count(DISTINCT vin) AS vehicles,
    count(*) FILTER (is_latest) AS current_vehicles,
    CASE WHEN current_vehicles > 1 THEN 'shared' WHEN vehicles > 1 THEN 'reissued'
        ELSE 'same_vehicle' END AS conflict
FROM ranked GROUP BY plate HAVING registrations > 1"""

PLATE_LOOKUP_AS_OF = """
WITH matched AS (
    SELECT request_id, q.plate, requested_at::DATE AS day, registration_id, vin, owner_id
    FROM plate_request q LEFT JOIN registration r
        ON r.plate = nullif(q.plate, '') AND registration_date <= requested_at::DATE
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY registration_date DESC, registration_id DESC) = 1)
SELECT * EXCLUDE (day), plate = (
    SELECT last(r.plate ORDER BY registration_date, r.registration_id) FROM registration r
    WHERE r.vin = matched.vin AND registration_date <= day) AS still_worn
FROM matched"""

PLATE_NEAR_MATCHES = """
WITH unmatched AS (
    SELECT plate, count(DISTINCT request_id) AS requests,
        translate(plate, 'abcdefghijklmnopqrstuvwxyz -', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cleaned
    FROM plate_request ANTI JOIN registration USING (plate) GROUP BY plate)
SELECT u.plate AS requested_plate, r.plate AS candidate_plate,
    len([i FOR i IN generate_series(1, length(cleaned)) IF cleaned[i] <> r.plate[i]])::INT
        AS distance,
    requests
FROM unmatched u JOIN (SELECT DISTINCT plate FROM registration) r
    ON length(cleaned) = length(r.plate)
    AND (length(cleaned) < 4 OR cleaned[:2] = r.plate[:2] OR cleaned[-2:] = r.plate[-2:])
WHERE cleaned <> '' AND distance <= 1"""
