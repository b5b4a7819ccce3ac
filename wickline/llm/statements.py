"""DuckDB reference queries for testing the SQL-expressible text job logic. Not built to scale."""

WORD_FREQUENCY_SCORES = r"""
WITH texts AS (
    SELECT doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents JOIN folds USING (doc_id)
),
tokens AS (
    -- A space is no word, so it can stand for the end.
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE item IS NOT NULL),
runs AS (
    SELECT doc_id, item, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([
            array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
        ]) AS run
    FROM split, widths WHERE width > 0 AND (item IS NULL OR width = least(len(words), 13))
),
hits AS (
    SELECT found.doc_id, windows.item, unnest(range(found.start, found.start + found.width)) AS word
    FROM runs AS found JOIN runs AS windows USING (run)
    WHERE found.doc_id IS NOT NULL AND windows.item IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
