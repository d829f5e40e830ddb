"""DuckDB SQL equivalents of the identity clustering and merge jobs."""

PERSON_IDENTITY_CLUSTERS = """
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT person_id, birth_date, replace(person_id, '/', '') AS digits,
        translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail
    FROM person),
link AS MATERIALIZED (
    SELECT a.person_id AS one, b.person_id AS other FROM marked a JOIN marked b USING (digits)
    UNION SELECT a.person_id, b.person_id FROM marked a JOIN marked b USING (birth_date, mail)),
reach(person_id, member) AS (
    SELECT * FROM link
    UNION SELECT person_id, other FROM reach JOIN link ON one = member)
SELECT person_id, min(member) AS cluster_id, count(DISTINCT member) AS members,
    coalesce(sum(points), 0)::BIGINT AS cluster_points
FROM reach LEFT JOIN fine ON driver_id = member
GROUP BY person_id HAVING members > 1"""

MERGE_DUPLICATE_PEOPLE = f"""
WITH member AS MATERIALIZED (
    SELECT person_id, cluster_id, members, cluster_points, score,
        if(count(score) OVER c = members, sum(score) OVER c, NULL) AS merged_score
    FROM ({PERSON_IDENTITY_CLUSTERS}) JOIN person USING (person_id)
    WINDOW c AS (PARTITION BY cluster_id)),
named(person_id) AS (
    SELECT owner_id FROM vehicle
    UNION ALL SELECT unnest([owner_id, officer_id]) FROM registration
    UNION ALL SELECT officer_id FROM theft
    UNION ALL SELECT unnest([driver_id, officer_id]) FROM fine
    UNION ALL SELECT unnest([driver_id, officer_id]) FROM ban),
moved AS (
    SELECT cluster_id, count(*) AS n FROM named JOIN member USING (person_id)
    WHERE person_id <> cluster_id GROUP BY ALL),
banned AS (
    SELECT cluster_id, count(*) FILTER (apart > 10) AS apart, count(*) FILTER (joint > 10) AS joint
    FROM (
        SELECT cluster_id,
            score + sum(points) OVER (PARTITION BY person_id ORDER BY fine_id) AS apart,
            merged_score + sum(points) OVER (PARTITION BY cluster_id ORDER BY fine_id) AS joint
        FROM fine JOIN member ON driver_id = person_id)
    GROUP BY cluster_id)
SELECT person_id, members, coalesce(n, 0) AS moved_references,
    (merged_score + cluster_points)::BIGINT AS score, coalesce(apart, 0) AS bans_before,
    coalesce(joint, 0) AS bans_after
FROM member LEFT JOIN moved USING (cluster_id) LEFT JOIN banned USING (cluster_id)
WHERE person_id = cluster_id"""
