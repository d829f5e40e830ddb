"""DuckDB SQL for the model-independent output columns of the jobs in `queries`."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXT_STATISTICS = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT *, list_filter(string_split(text, chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded
    FROM split)
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(worded) - len(list_distinct(worded)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lines LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, {_LOWER_SQL.format(f"unnest(list_append({_WORDS_SQL}, ''))")} AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

LISTED_URL_RULES = f"""
WITH parsed AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
listed(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN listed ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
