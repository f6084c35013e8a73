try_cast(regexp_extract(
    $1, '^(\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?)(\+07:00)?$', 1
) AS TIMESTAMP)
