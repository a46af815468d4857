"""DuckDB reference queries defining the expected output of some corpus jobs. They do not scale."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM placed WHERE next_word IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, via) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON via = one
)
SELECT doc_id, n AS n_shingles, min(via) AS component_id, doc_id = min(via) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

# ``{turns}`` is a placeholder for the relation containing the conversation turns.
CONVERSATION_DIGESTS_SQL = """
WITH said AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns}
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place
    FROM said
), marked AS (
    SELECT *, CASE
        WHEN role = lag(role) OVER (PARTITION BY conv_id, turn // 1024 ORDER BY place)
        THEN '<next/>'
        ELSE '<turn role="'
             || replace(replace(replace(role, '&', '&amp;'), '<', '&lt;'), '"', '&quot;')
             || '"></turn>' || chr(10) END AS markers
    FROM placed
), gathered AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS loss,
           sum(length(markers || replace(replace(text, '&', '&amp;'), '<', '&lt;'))) AS characters
    FROM marked GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256, characters::BIGINT AS formatted_chars
FROM gathered
"""
