"""DuckDB SQL CTEs for scores and bans, used as the reference implementation in tests."""

from roadledger.registry.validation_sql import CHECKED_PENALTY

SCORED_FINE = """scored_fine AS (
    SELECT fine.*, (person.score + sum(points) OVER (PARTITION BY driver_id ORDER BY fine_id))
        ::BIGINT AS score_after
    FROM fine JOIN person ON person_id = driver_id)"""

CURRENT_SCORE = """current_score AS (
    SELECT person_id, (score + coalesce(sum(points), 0))::BIGINT AS score
    FROM person LEFT JOIN fine ON driver_id = person_id
    GROUP BY person_id, score)"""

EVERY_BAN = f"""{SCORED_FINE},
every_ban AS (
    SELECT driver_id, duration, ban_date FROM ban
    UNION ALL
    SELECT driver_id, points_validity, fine_date FROM scored_fine WHERE score_after > 10)"""

APPLIED_PENALTY = f"""{CHECKED_PENALTY}, {CURRENT_SCORE},
applied_penalty AS (
    SELECT *, kind = 'ban' OR coalesce(score_after > 10, false) AS bans
    FROM (
        SELECT checked_penalty.*, CASE WHEN kind = 'fine' THEN
            score + sum(points_value) FILTER (kind = 'fine')
                OVER (PARTITION BY driver_id ORDER BY seq) END::BIGINT AS score_after
        FROM checked_penalty JOIN current_score ON person_id = driver_id
        WHERE outcome = 'sound'))"""
