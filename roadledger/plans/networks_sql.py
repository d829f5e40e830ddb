"""Ownership graph queries in DuckDB SQL."""

_LINK = """owned AS MATERIALIZED (
    SELECT owner_id, vin FROM vehicle UNION SELECT owner_id, vin FROM registration),
link AS MATERIALIZED (
    SELECT DISTINCT a.owner_id AS one, b.owner_id AS other FROM owned a JOIN owned b USING (vin))"""

OWNERSHIP_NETWORKS = f"""
WITH RECURSIVE {_LINK},
label(owner_id, network_id) USING KEY (owner_id) AS (
    SELECT DISTINCT owner_id, owner_id FROM owned
    UNION ALL
    SELECT other, min(changed.network_id)
    FROM label changed JOIN link ON one = changed.owner_id
    JOIN recurring.label known ON known.owner_id = other
    WHERE changed.network_id < known.network_id GROUP BY other)
SELECT owner_id, network_id, network_owners, network_vehicles
FROM label JOIN (
    SELECT network_id, count(DISTINCT owner_id) AS network_owners,
        count(DISTINCT vin) AS network_vehicles
    FROM label JOIN owned USING (owner_id) GROUP BY network_id) USING (network_id)"""

THEFT_LINK_DISTANCE = f"""
WITH RECURSIVE {_LINK},
reached(owner_id, hops, source_id) USING KEY (owner_id) AS (
    SELECT owner_id, 0, owner_id FROM vehicle
    WHERE vin IN (SELECT vin FROM theft WHERE status = 'nenájdené')
    GROUP BY owner_id HAVING count(*) >= 2
    UNION ALL
    SELECT other, min(hops) + 1, min(source_id) FROM reached JOIN link ON one = owner_id
    WHERE other NOT IN (SELECT owner_id FROM recurring.reached) GROUP BY other)
SELECT * FROM reached"""

_ITERATIONS = "".join(f""",
score_{step} AS MATERIALIZED (
    SELECT owner_id, bought, sold, n, 0.15 / n + 0.85 * (coalesce(received, 0)
        + coalesce(sum(rank_score) FILTER (sold = 0) OVER (), 0) / n) AS rank_score
    FROM score_{step - 1} LEFT JOIN (
        SELECT buyer, sum(rank_score / sold) AS received
        FROM transfer JOIN score_{step - 1} ON owner_id = seller GROUP BY buyer)
        ON buyer = owner_id)""" for step in range(1, 21))

VEHICLE_TRADER_RANK = f"""
WITH transfer AS MATERIALIZED (
    SELECT owner_id AS buyer,
        lag(owner_id) OVER (PARTITION BY vin ORDER BY registration_date, registration_id) AS seller
    FROM registration QUALIFY seller <> buyer),
score_0 AS MATERIALIZED (
    SELECT owner_id, count(*) FILTER (buys) AS bought, count(*) FILTER (NOT buys) AS sold,
        count(*) OVER () AS n, 1 / n AS rank_score
    FROM (
        SELECT buyer AS owner_id, true AS buys FROM transfer
        UNION ALL SELECT seller, false FROM transfer)
    GROUP BY owner_id){_ITERATIONS}
SELECT owner_id, bought, sold, rank_score FROM score_20"""
