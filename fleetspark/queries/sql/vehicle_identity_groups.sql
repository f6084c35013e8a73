WITH RECURSIVE marks AS (
    SELECT row_id, {plate_key(plate)} AS plate, upper({clean(vin)}) AS vin, upper({clean(engine_no)}) AS engine
    FROM assets
), links AS (
    SELECT one.row_id AS one, other.row_id AS other
    FROM marks one JOIN marks other ON one.plate = other.plate OR one.vin = other.vin OR one.engine = other.engine
), reached AS (
    SELECT row_id, row_id AS relative FROM marks
    UNION
    SELECT row_id, other FROM reached JOIN links ON one = relative
)
SELECT
    row_id, group_id, count(*) OVER family AS group_rows, count(DISTINCT plate) OVER family AS plates,
    count(DISTINCT vin) OVER family AS vins, plates > 1 OR vins > 1 AS needs_review
FROM marks JOIN (SELECT row_id, min(relative) AS group_id FROM reached GROUP BY ALL) USING (row_id)
WINDOW family AS (PARTITION BY group_id)
