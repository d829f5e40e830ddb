"""DuckDB reference queries for the ban reports."""

from roadledger.registry.ledger_sql import EVERY_BAN

# Each driver's banned days up to the end of 2024, one row per day.
_BANNED_DAY = f"""{EVERY_BAN},
span AS (
    SELECT driver_id, ban_date, least(duration, DATE '2025-01-01' - ban_date) AS days,
        count(*) AS bans
    FROM every_ban WHERE days > 0 GROUP BY ALL),
banned_day AS (
    SELECT driver_id, ban_date + passed::INT AS day, sum(bans) AS active,
        coalesce(sum(bans) FILTER (passed = 0), 0) AS started
    FROM (SELECT *, unnest(range(days)) AS passed FROM span) GROUP BY ALL)"""

BAN_PERIODS = f"""
WITH {_BANNED_DAY}
SELECT driver_id, min(day) AS start_date, max(day) AS end_date, sum(started)::BIGINT AS bans
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY driver_id ORDER BY day))::INT AS run
    FROM banned_day)
GROUP BY driver_id, run"""

FINES_DURING_BAN = f"""
WITH {EVERY_BAN}
SELECT fine_id, driver_id, fine_date, count(*) AS active_bans
FROM fine JOIN every_ban USING (driver_id)
WHERE fine_date - ban_date BETWEEN 1 AND duration - 1
GROUP BY ALL"""

BANNED_DRIVERS_DAILY = f"""
WITH {_BANNED_DAY}
SELECT report_date::DATE AS report_date, count(driver_id) AS banned_drivers,
    coalesce(sum(active), 0)::BIGINT AS active_bans, coalesce(sum(started), 0)::BIGINT AS new_bans
FROM generate_series(DATE '2015-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(report_date)
LEFT JOIN banned_day ON day = report_date
GROUP BY ALL"""
