WITH pieces AS {typed_fragments}, wordings AS (
    SELECT unnest(phrases) AS phrase, label, section, problem_name FROM {complaint_dictionary}
), pairs AS (
    SELECT fragment, phrase, percent, typed.form AS text, known.form AS entry
    FROM (
        SELECT DISTINCT fragment, unnest([100, 95]) AS percent,
            unnest([fragment, array_to_string(list_sort({words(fragment)}), ' ')]) AS form
        FROM pieces
    ) typed
    JOIN (
        SELECT DISTINCT phrase, unnest([100, 95]) AS percent,
            unnest([phrase, array_to_string(list_sort({words(phrase)}), ' ')]) AS form
        FROM wordings
    ) known USING (percent)
), scored AS (
    SELECT fragment, phrase, greatest(
        CASE WHEN length(short) > 0.85 * length(long)
            THEN (length(long) - levenshtein(short, long)) * percent / (length(long) * 100)
        END,
        -- Under 36 characters a partial match has at most one edit, which leaves one half whole.
        CASE WHEN percent = 100 AND length(long) >= 1.5 * length(short) AND (
            length(short) >= 36
            OR contains(long, left(short, length(short) // 2))
            OR contains(long, right(short, length(short) // 2))
        ) THEN (length(short) - {least_edits_within}) * 90 / (length(short) * 100) END
    ) AS score
    FROM {as_bytes(pairs)}
), winners AS (
    SELECT * FROM scored JOIN wordings USING (phrase)
    WHERE score > 0.85
    QUALIFY row_number() OVER (PARTITION BY fragment ORDER BY score DESC, label, section, phrase) = 1
)
SELECT row_id, position, fragment, score, phrase, label, section, problem_name
FROM pieces LEFT JOIN winners USING (fragment)
