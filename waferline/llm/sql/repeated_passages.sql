-- Every window of every document, with no anchors and no hashes.
WITH docs AS (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, coalesce(doc_id, 9223372036854775807) AS precedence,
        unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS gram
    FROM docs
), later AS (
    SELECT * FROM windows QUALIFY precedence > min(precedence) OVER (PARTITION BY gram)
), kept AS (
    SELECT row_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM (SELECT row_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM docs)
    ANTI JOIN (SELECT row_id, unnest(range(start, start + 13)) AS place FROM later)
        USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(remainder, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)
