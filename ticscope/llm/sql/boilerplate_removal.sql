WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
marked AS (
    SELECT *, content IN (
        SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5
    ) AS removed
    FROM lines
),
rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
           count(*) FILTER (removed) AS n_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
