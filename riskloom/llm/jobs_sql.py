"""DuckDB reference queries for the corpus job outputs that are computed exactly."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), blocked AS (
    SELECT DISTINCT host FROM urls
    WHERE regexp_matches(host, '(^|[^a-z])(ads|adult|bets|betting|casino|pills|poker|porn|spam|viagra|xxx)([^a-z]|$)')
), matched AS (
    SELECT u.*,
           (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS rule,
           (SELECT arg_max(b.host, length(b.host)) FROM blocked b
            WHERE ends_with('.' || u.host, '.' || b.host)) AS blocked_host
    FROM urls u
)
SELECT m.page_id, m.host, m.path, m.rule,
       coalesce(r.verdict, if(m.blocked_host IS NULL, 'allow', 'block')) AS verdict, m.blocked_host
FROM matched m LEFT JOIN rules r ON m.rule = r.host || r.path
"""

QUALITY_COUNTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE checksum(doc_id, digits, bit, crc) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295 FROM documents
    UNION ALL
    -- CRC-32, one bit at a time; 3988292384 is its reflected polynomial.
    SELECT doc_id, digits, bit + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[bit // 8 + 1]) >> (bit % 8)) & 1))
    FROM checksum WHERE bit < 8 * length(digits)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN checksum USING (doc_id) WHERE bit = 8 * length(digits)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
