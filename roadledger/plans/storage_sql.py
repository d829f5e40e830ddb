"""The contents of the materialized tables in DuckDB SQL."""

from roadledger.plans.loading_sql import NEW_THEFT, THEFTS_AFTER_LOAD
from roadledger.plans.reports_sql import OFFICER_THEFT_STATS

CREATE_SNAPSHOT = "SELECT * FROM theft WHERE status = 'nenájdené'"

SNAPSHOT_STALENESS = f"""
SELECT theft_id, vin, theft_date, damage, theft_id IN (SELECT theft_id FROM theft) AS in_snapshot
FROM ({THEFTS_AFTER_LOAD}) WHERE status = 'nenájdené'"""

REBUILD_SNAPSHOT = f"SELECT * FROM ({THEFTS_AFTER_LOAD}) WHERE status = 'nenájdené'"

REFRESH_SNAPSHOT = REBUILD_SNAPSHOT

UPDATE_OFFICER_TOTALS = f"""
WITH {NEW_THEFT}
SELECT officer_id, count(*) AS theft_count, sum(damage)::BIGINT AS total_damage,
    avg(damage) AS avg_damage,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM (
    SELECT officer_id, damage, false AS is_new FROM theft
    UNION ALL SELECT officer_id, damage, true FROM new_theft)
GROUP BY officer_id"""

MERGE_VEHICLE_OWNERS = """
SELECT vin, coalesce(r.owner_id, v.owner_id) AS owner_id, v.owner_id AS previous_owner_id, plate,
    CASE WHEN r.owner_id IS NULL THEN 'unregistered' WHEN r.owner_id = v.owner_id THEN 'unchanged'
        ELSE 'updated' END AS action
FROM vehicle v LEFT JOIN registration r USING (vin)
QUALIFY row_number() OVER (
    PARTITION BY vin ORDER BY registration_date DESC, registration_id DESC) = 1"""

THEFTS_BY_OFFICER = "SELECT * FROM theft"

OFFICER_STATS_FROM_LAYOUT = OFFICER_THEFT_STATS

CURRENT_OFFICER_THEFTS = (
    f"SELECT * FROM ({THEFTS_AFTER_LOAD}) WHERE officer_id = '7909264413'"
)
