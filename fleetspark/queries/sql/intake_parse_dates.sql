WITH readings AS (
    SELECT
        row_id, source,
        {read_time(created)} AS created_dm, {read_time_month_first(created)} AS created_md,
        {read_time(completed)} AS completed_dm, {read_time_month_first(completed)} AS completed_md
    FROM {form_fields}
    WHERE counts
), choices AS (
    SELECT
        source,
        count(created_dm) * 10 < count(*) * 7 AND count(created_md) > count(created_dm) AS created_month_first,
        count(completed_dm) * 10 < count(*) * 7 AND count(completed_md) > count(completed_dm) AS completed_month_first
    FROM readings
    GROUP BY source
)
SELECT
    row_id, source,
    if(created_month_first, created_md, created_dm) AS created_at,
    if(completed_month_first, completed_md, completed_dm) AS completed_at,
    created_month_first, completed_month_first
FROM readings JOIN choices USING (source)
