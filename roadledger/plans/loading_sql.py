"""DuckDB SQL queries that reproduce the results of the load jobs."""

from roadledger.registry.ledger_sql import APPLIED_PENALTY
from roadledger.registry.validation_sql import (
    CHECKED_PENALTY,
    CHECKED_PERSON,
    CHECKED_REGISTRATION,
    CHECKED_THEFT,
    CHECKED_VEHICLE,
)

# A recursive CTE simulates row-by-row inserts for candidates with conflicting keys.
LOAD_PEOPLE = f"""
WITH RECURSIVE {CHECKED_PERSON},
candidate AS MATERIALIZED (
    SELECT seq, person_id, badge_value,
        count(*) OVER (PARTITION BY person_id) > 1
            OR count(badge_value) OVER (PARTITION BY badge_value) > 1 AS contested
    FROM checked_person c
    WHERE outcome = 'sound' AND person_id NOT IN (SELECT person_id FROM person)
        AND NOT EXISTS (FROM person WHERE person.badge_number = c.badge_value)),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY seq) AS turn FROM candidate WHERE contested),
inserted(turn, seq, won, ids, badges) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[], []::BIGINT[]
    UNION ALL
    SELECT turn, seq, free,
        CASE WHEN free THEN list_append(ids, person_id) ELSE ids END,
        CASE WHEN free THEN list_append(badges, badge_value) ELSE badges END
    FROM (
        SELECT queue.*, ids, badges, NOT list_contains(ids, person_id)
            AND NOT coalesce(list_contains(badges, badge_value), false) AS free
        FROM inserted JOIN queue ON queue.turn = inserted.turn + 1)),
winner AS (
    SELECT person_id, seq AS won_at FROM candidate
    WHERE NOT contested OR seq IN (SELECT seq FROM inserted WHERE won))
SELECT seq, person_id,
    CASE WHEN outcome = 'invalid' THEN 'invalid' WHEN won_at = seq THEN 'accepted'
        WHEN won_at < seq OR person_id IN (SELECT person_id FROM person) THEN 'duplicate_id'
        ELSE 'duplicate_badge' END AS outcome,
    CASE WHEN won_at = seq THEN birth_value END AS birth_date,
    CASE WHEN won_at = seq THEN score_value END AS score,
    CASE WHEN won_at = seq THEN badge_value END AS badge_number
FROM checked_person LEFT JOIN winner USING (person_id)"""

LOAD_VEHICLES = f"""
WITH {CHECKED_VEHICLE}
SELECT seq, vin, owner_id, verdict AS outcome,
    CASE WHEN verdict = 'accepted' THEN year_value::INT END AS production_year
FROM (
    SELECT *, CASE WHEN outcome <> 'sound' THEN outcome
        WHEN vin IN (SELECT vin FROM vehicle) OR seq > min(seq) OVER (PARTITION BY vin, outcome)
        THEN 'duplicate' ELSE 'accepted' END AS verdict
    FROM checked_vehicle)"""

LOAD_REGISTRATIONS = f"""
WITH {CHECKED_REGISTRATION}
SELECT seq, 'accepted' AS outcome,
    (SELECT coalesce(max(registration_id), 0) FROM registration) + row_number() OVER (ORDER BY seq)
        AS registration_id,
    date_value AS registration_date, plate
FROM checked_registration WHERE outcome = 'sound'
UNION ALL
SELECT seq, outcome, NULL, NULL, plate FROM checked_registration WHERE outcome <> 'sound'"""

NEW_THEFT = f"""{CHECKED_THEFT},
new_theft AS (
    SELECT (SELECT coalesce(max(theft_id), 0) FROM theft) + row_number() OVER (ORDER BY seq)
            AS theft_id,
        vin, officer_id, date_value AS theft_date, place, damage_value AS damage, status, seq
    FROM checked_theft WHERE outcome = 'sound')"""

LOAD_THEFTS = f"""
WITH {NEW_THEFT}
SELECT seq, replace(outcome, 'sound', 'accepted') AS outcome, theft_id, n.theft_date, n.damage
FROM checked_theft LEFT JOIN new_theft n USING (seq)"""

THEFTS_AFTER_LOAD = f"""
WITH {NEW_THEFT}
SELECT * FROM theft UNION ALL SELECT * EXCLUDE (seq) FROM new_theft"""

INGEST_FINES = f"""
WITH {APPLIED_PENALTY}
SELECT seq, 'accepted' AS outcome,
    CASE WHEN kind = 'fine' THEN (SELECT coalesce(max(fine_id), 0) FROM fine)
        + row_number() OVER (PARTITION BY kind ORDER BY seq) END AS fine_id,
    score_after,
    CASE WHEN bans THEN (SELECT coalesce(max(ban_id), 0) FROM ban)
        + row_number() OVER (PARTITION BY bans ORDER BY seq) END AS ban_id
FROM applied_penalty
UNION ALL
SELECT seq, outcome, NULL, NULL, NULL FROM checked_penalty WHERE outcome <> 'sound'"""

LOAD_THEN_RELEASE = f"""
WITH {CHECKED_REGISTRATION}, {CHECKED_THEFT}, {CHECKED_PENALTY},
people AS MATERIALIZED (
    SELECT person_id, score FROM person
    UNION ALL SELECT person_id, score FROM ({LOAD_PEOPLE}) WHERE outcome = 'accepted'),
loaded_vehicle AS MATERIALIZED (
    SELECT *, owner_id IN (SELECT person_id FROM people) AS owned FROM ({LOAD_VEHICLES})),
retried_vehicle AS (
    SELECT seq, vin, CASE WHEN NOT owned THEN 'orphan'
        WHEN vin IN (SELECT vin FROM vehicle) OR seq > min(seq) OVER (PARTITION BY vin, owned)
            OR vin IN (SELECT vin FROM loaded_vehicle WHERE outcome = 'accepted') THEN 'duplicate'
        ELSE 'accepted' END AS outcome
    FROM loaded_vehicle l WHERE l.outcome = 'orphan'),
vins AS MATERIALIZED (
    SELECT vin FROM vehicle
    UNION SELECT vin FROM loaded_vehicle WHERE outcome = 'accepted'
    UNION SELECT vin FROM retried_vehicle WHERE outcome = 'accepted'),
valid_event AS (
    SELECT 'registration_feed' AS feed, seq, officer_id, outcome = 'orphan' AS late,
        (SELECT max(registration_id) FROM registration) AS last_id,
        vin IN (FROM vins) AND owner_id IN (SELECT person_id FROM people) AS known
    FROM checked_registration WHERE outcome <> 'invalid'
    UNION ALL
    SELECT 'theft_feed', seq, officer_id, outcome = 'orphan', (SELECT max(theft_id) FROM theft),
        vin IN (FROM vins)
    FROM checked_theft WHERE outcome <> 'invalid'),
inserted_penalty AS (
    SELECT seq, kind, outcome = 'orphan' AS late, CASE WHEN kind = 'fine' THEN score
        + (SELECT coalesce(sum(points), 0) FROM fine WHERE driver_id = person_id)
        + sum(points_value) FILTER (kind = 'fine') OVER (PARTITION BY person_id ORDER BY late, seq)
        END::BIGINT AS score_after
    FROM checked_penalty JOIN people ON person_id = driver_id
    WHERE outcome <> 'invalid' AND officer_id IN (SELECT person_id FROM people)),
released_penalty AS (
    SELECT *, CASE WHEN kind = 'fine' THEN (SELECT coalesce(max(fine_id), 0) FROM fine)
            + row_number() OVER (PARTITION BY kind ORDER BY late, seq) END AS fine_id,
        CASE WHEN bans THEN (SELECT coalesce(max(ban_id), 0) FROM ban)
            + row_number() OVER (PARTITION BY bans ORDER BY late, seq) END AS ban_id
    FROM (SELECT *, kind = 'ban' OR score_after > 10 AS bans FROM inserted_penalty))
SELECT 'penalty_feed' AS feed, seq, if(r.kind IS NULL, 'orphan', 'accepted') AS outcome,
    coalesce(fine_id, ban_id) AS new_id, score_after,
    CASE WHEN r.kind = 'fine' THEN ban_id END AS automatic_ban_id
FROM checked_penalty c LEFT JOIN released_penalty r USING (seq) WHERE c.outcome = 'orphan'
UNION ALL
SELECT 'vehicle_feed', seq, outcome, NULL, NULL, NULL FROM retried_vehicle
UNION ALL
SELECT feed, seq, if(sound, 'accepted', 'orphan'), CASE WHEN sound THEN coalesce(last_id, 0)
    + row_number() OVER (PARTITION BY feed, sound ORDER BY late, seq) END, NULL, NULL
FROM (SELECT *, known AND officer_id IN (SELECT person_id FROM people) AS sound FROM valid_event)
QUALIFY late"""

REPLACE_THEFTS = f"""
WITH {NEW_THEFT}
SELECT row_number() OVER (ORDER BY seq) AS theft_id, * EXCLUDE (theft_id, seq) FROM new_theft"""

REPLACE_VEHICLES = f"""
WITH {CHECKED_VEHICLE}
SELECT vin, owner_id, model, vehicle_type, colour, year_value::INT AS production_year,
    roadworthiness, emission_class
FROM checked_vehicle WHERE outcome = 'sound'
QUALIFY seq = min(seq) OVER (PARTITION BY vin)"""

CONVERT_PEOPLE = f"""
WITH {CHECKED_PERSON}
SELECT seq, birth_value AS birth_date, kept_score AS score, kept_badge AS badge_number,
    concat_ws(',',
        CASE WHEN c.birth_date <> '' AND birth_value IS NULL THEN 'birth_date' END,
        CASE WHEN c.score <> '' AND kept_score IS NULL THEN 'score' END,
        CASE WHEN c.badge_number <> '' AND kept_badge IS NULL THEN 'badge_number' END
    ) AS failed_columns
FROM (
    SELECT *, CASE WHEN abs(score_value) <= 9999999999 THEN score_value END AS kept_score,
        CASE WHEN abs(badge_value) <= 9999999999 THEN badge_value END AS kept_badge
    FROM checked_person) c"""

OPENING_SCORES = f"""
WITH {CHECKED_PERSON}
SELECT seq, person_id, CASE WHEN abs(score_value) <= 9999999999 THEN score_value END AS score,
    c.score IS NOT DISTINCT FROM 'DEFAULT' AS defaulted
FROM checked_person c"""

FINE_SERIAL_NUMBERS = """
SELECT fine_id, driver_id, row_number() OVER (ORDER BY fine_id) AS serial_number FROM fine"""
