"""Penalty scores in DuckDB SQL."""

from roadledger.registry.ledger_sql import (
    APPLIED_PENALTY,
    CURRENT_SCORE,
    EVERY_BAN,
    SCORED_FINE,
)

DRIVER_SCORES = f"WITH {CURRENT_SCORE} SELECT * FROM current_score"

PENDING_SCORES = f"""
WITH {APPLIED_PENALTY}
SELECT person_id, (score + coalesce(sum(points_value) FILTER (kind = 'fine'), 0))::BIGINT AS score
FROM current_score LEFT JOIN applied_penalty ON driver_id = person_id
GROUP BY person_id, score"""

RUNNING_SCORE = (
    f"WITH {SCORED_FINE} SELECT fine_id, driver_id, score_after FROM scored_fine"
)

AUTOMATIC_BANS = f"""
WITH {SCORED_FINE}
SELECT fine_id, driver_id, officer_id, 'príliš vysoké skóre vodiča' AS reason,
    points_validity AS duration, fine_date AS ban_date
FROM scored_fine WHERE score_after > 10"""

DRIVER_RECORD = f"""
WITH {EVERY_BAN}, {CURRENT_SCORE}
SELECT person_id,
    (SELECT count(*) FROM vehicle WHERE owner_id = person_id) AS vehicles,
    (SELECT count(*) FROM fine WHERE driver_id = person_id) AS fines,
    (SELECT count(*) FROM ban WHERE driver_id = person_id) AS manual_bans,
    score,
    (SELECT count(*) FROM scored_fine WHERE driver_id = person_id AND score_after > 10)
        AS automatic_bans,
    (SELECT min(fine_id) FROM scored_fine WHERE driver_id = person_id AND score_after > 10)
        AS crossing_fine_id,
    (SELECT max(ban_date) FROM every_ban WHERE driver_id = person_id) AS last_ban_date
FROM current_score"""

POINTS_IN_FORCE = """
WITH given AS (
    SELECT driver_id, fine_date, points_validity, sum(points) AS points
    FROM fine WHERE fine_date <= DATE '2024-12-31' GROUP BY ALL),
turning_day AS (
    SELECT driver_id, fine_date AS day FROM given
    UNION SELECT driver_id, DATE '2024-12-31' FROM given
    UNION SELECT driver_id, fine_date + points_validity::INT FROM given
    WHERE points_validity BETWEEN 1 AND DATE '2024-12-31' - fine_date),
standing AS (
    SELECT driver_id, day, sum(points)::BIGINT AS lifetime_points,
        coalesce(sum(points) FILTER (day - fine_date BETWEEN 0 AND points_validity - 1), 0)::BIGINT
            AS in_force
    FROM turning_day JOIN given USING (driver_id) GROUP BY ALL)
SELECT driver_id, lifetime_points, arg_max(in_force, day) AS current_points,
    max(in_force) AS peak_points, first(day ORDER BY in_force DESC, day) AS peak_date
FROM standing GROUP BY ALL"""

BAN_THRESHOLD_SWEEP = f"""
WITH {SCORED_FINE}
SELECT threshold::INT AS threshold, count(fine_id) AS bans, count(DISTINCT driver_id) AS drivers
FROM range(31) t(threshold) LEFT JOIN scored_fine ON score_after > threshold
GROUP BY ALL"""

BACKDATED_FINE_EFFECT = """
SELECT fine_id, driver_id, fine_date,
    (score + sum(points) OVER (PARTITION BY driver_id ORDER BY fine_id))::BIGINT
        AS score_by_arrival,
    (score + sum(points) OVER (PARTITION BY driver_id ORDER BY fine_date, fine_id))::BIGINT
        AS score_by_date
FROM fine JOIN person ON person_id = driver_id
QUALIFY (score_by_arrival > 10) <> (score_by_date > 10)"""

DOUBLE_ENTERED_FINES = """
WITH marked AS (
    SELECT *, fine_id > min(fine_id) OVER (
        PARTITION BY driver_id, officer_id, reason, points, points_validity, fine_date, place)
        AS is_copy
    FROM fine),
scored AS (
    SELECT *, score + sum(points) OVER arrival AS recorded,
        score + sum(CASE WHEN is_copy THEN 0 ELSE points END) OVER arrival AS corrected
    FROM marked JOIN person ON person_id = driver_id
    WINDOW arrival AS (PARTITION BY driver_id ORDER BY fine_id))
SELECT driver_id, count(*) FILTER (is_copy) AS copies,
    (sum(points) FILTER (is_copy))::BIGINT AS extra_points,
    count(*) FILTER (recorded > 10) AS bans_recorded,
    count(*) FILTER (corrected > 10 AND NOT is_copy) AS bans_without_copies,
    last(corrected ORDER BY fine_id)::BIGINT AS corrected_score
FROM scored GROUP BY driver_id HAVING copies > 0"""
