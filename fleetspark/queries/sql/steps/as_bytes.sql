-- Edit distances here count bytes, so each wider character of the short text gets a capital of its own.
SELECT
    * EXCLUDE (wide),
    translate(shorter, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS short,
    regexp_replace(translate(longer, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^\x00-\x7f]', chr(1), 'g') AS long
FROM (
    SELECT
        *,
        if(length(text) <= length(entry), text, entry) AS shorter,
        if(length(text) <= length(entry), entry, text) AS longer,
        coalesce(array_to_string(list_distinct(regexp_extract_all(shorter, '[^\x00-\x7f]')), ''), '') AS wide
    FROM $1
)
