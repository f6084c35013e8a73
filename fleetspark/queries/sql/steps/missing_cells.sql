SELECT '$1' AS sheet, column_name, count(*) AS total_rows, count(*) - count({clean(cell)}) AS missing
FROM (SELECT columns(* EXCLUDE (row_id))::VARCHAR FROM $1) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (columns(*)))
GROUP BY column_name
