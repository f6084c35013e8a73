WITH names AS (
    SELECT mapped_name, count(*) AS pieces, lower(mapped_name) AS text, {word_set(text)} AS ours
    FROM {map_parts_by_regex}
    GROUP BY mapped_name
), listed AS (
    SELECT row_id, {clean(part_name)} AS canonical, lower(canonical) AS entry, {word_set(entry)} AS theirs
    FROM part_catalog
    WHERE canonical IS NOT NULL
), pairs AS (FROM names, listed), winners AS (
    SELECT
        mapped_name, canonical, least(len(ours), len(theirs)) AS fewer, {least_edits_within} AS edits,
        CASE
            WHEN text = entry THEN 1
            WHEN fewer > 0 AND len(list_intersect(ours, theirs)) = fewer THEN 2
            WHEN edits * 5 <= length(short) THEN 3
        END AS tier,
        if(tier = 2, -greatest(len(ours), len(theirs)) / fewer, edits / length(short)) AS cost
    FROM {as_bytes(pairs)}
    QUALIFY tier IS NOT NULL AND row_number() OVER (PARTITION BY mapped_name ORDER BY tier, cost, row_id) = 1
)
SELECT mapped_name, pieces, canonical AS part_name, coalesce(['exact', 'words', 'near'][tier], 'none') AS method
FROM names LEFT JOIN winners USING (mapped_name)
