"""DuckDB SQL equivalents of the reports on fines."""

LICENCE_CLASS_STATS = """
WITH listed AS (
    SELECT DISTINCT person_id, translate(trim(piece, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS class
    FROM (SELECT person_id, unnest(string_split(licence_classes, ',')) AS piece FROM person)
    WHERE class <> '')
SELECT coalesce(class, 'none') AS licence_class, count(DISTINCT person_id) AS holders,
    count(DISTINCT driver_id) AS fined_holders, count(fine_id) AS fines
FROM person LEFT JOIN listed USING (person_id) LEFT JOIN fine ON driver_id = person_id
GROUP BY ALL"""

MONTHLY_FINE_TREND = """
WITH monthly AS (
    SELECT reason, date_trunc('month', fine_date)::DATE AS month_start, count(*) AS fines,
        sum(points)::BIGINT AS total_points
    FROM fine GROUP BY ALL)
SELECT m.*,
    coalesce(sum(e.fines) FILTER (date_diff('month', e.month_start, m.month_start) = 12), 0)::BIGINT
        AS fines_year_before,
    (sum(e.fines) FILTER (date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11))
        ::BIGINT AS fines_12_months
FROM monthly m JOIN monthly e ON e.reason = m.reason
GROUP BY ALL"""

OFFENCE_ASSOCIATIONS = """
WITH RECURSIVE everyone AS (SELECT count(DISTINCT driver_id) AS n FROM fine),
single AS MATERIALIZED (
    SELECT reason, list(DISTINCT driver_id) AS offenders, n FROM fine, everyone GROUP BY ALL
    HAVING len(offenders) >= 5 AND len(offenders) * 50 >= n),
itemset(members, offenders, expected, n) AS (
    SELECT [reason], offenders, len(offenders) / n, n FROM single
    UNION ALL
    SELECT list_append(members, reason), list_intersect(i.offenders, s.offenders) AS common,
        expected * len(s.offenders) / s.n, s.n
    FROM itemset i JOIN single s ON reason > members[-1]
    WHERE len(common) >= 5 AND len(common) * 50 >= s.n)
SELECT array_to_string(members, ' | ') AS reasons, len(members)::INT AS set_size,
    len(offenders) AS drivers, len(offenders) / n / expected AS lift
FROM itemset"""
