"""Officer reports in DuckDB SQL."""

from roadledger.plans.reports_sql import RECOVERY_RATE

OFFICER_RECOVERY_RATES = f"""
SELECT person_id, total, recovered, {RECOVERY_RATE}
FROM (
    SELECT person_id, person_type, count(theft_id) AS total,
        count(*) FILTER (status = 'nájdené') AS recovered
    FROM person LEFT JOIN theft ON officer_id = person_id GROUP BY ALL)
WHERE person_type = 'policajt' OR total > 0"""

OFFICER_WORKLOAD = """
SELECT *, (rank() OVER (PARTITION BY department ORDER BY records DESC))::INT AS department_rank,
    records / nullif(sum(records) OVER (PARTITION BY department), 0) AS department_share
FROM (
    SELECT *, registrations + thefts + fines + manual_bans AS records
    FROM (
        SELECT person_id, department,
            (SELECT count(*) FROM registration WHERE officer_id = person_id) AS registrations,
            (SELECT count(*) FROM theft WHERE officer_id = person_id) AS thefts,
            (SELECT count(*) FROM fine WHERE officer_id = person_id) AS fines,
            (SELECT count(*) FROM ban WHERE officer_id = person_id) AS manual_bans
        FROM person WHERE person_type = 'policajt'))"""

OFFICER_STRICTNESS = """
WITH usual AS (
    SELECT reason, first(points ORDER BY times DESC, points) AS usual_points
    FROM (SELECT reason, points, count(*) AS times FROM fine GROUP BY ALL) GROUP BY reason),
rated AS (
    SELECT officer_id, points > usual_points AS is_strict, avg(is_strict::INT) OVER () AS p
    FROM fine JOIN usual USING (reason))
SELECT officer_id, count(*) AS fines, count(*) FILTER (is_strict) AS strict_fines,
    (strict_fines - fines * p) / nullif(sqrt(fines * p * (1 - p)), 0) AS z_score,
    coalesce(z_score > 4, false) AS unusual
FROM rated GROUP BY officer_id, p"""
