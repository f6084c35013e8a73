WITH pieces AS (
    SELECT row_id, position, piece, coalesce(lower(color), '') AS color, coalesce(lower(bike_type), '') AS model
    FROM {explode_item_list} JOIN {visits} USING (row_id)
), rules AS (
    SELECT
        row_id AS rule_id, {clean(pattern)} AS pattern, {clean(part_name)} AS name,
        coalesce(lower({clean(colors)}), 'neutral') AS colors, coalesce(lower({clean(bike_type)}), 'gen') AS models
    FROM part_catalog
), winners AS (
    SELECT piece, color, model, name, rule_id
    FROM (SELECT DISTINCT piece FROM pieces)
    JOIN rules ON try(regexp_matches(piece, pattern, 'i'))
    JOIN (SELECT DISTINCT piece, color, model FROM pieces) USING (piece)
    WHERE name IS NOT NULL
        AND models IN ('gen', model)
        AND (colors = 'neutral' OR list_contains({list_items(colors)}, color))
    QUALIFY row_number() OVER (PARTITION BY piece, color, model ORDER BY length(pattern) DESC, rule_id) = 1
)
SELECT row_id, position, piece, coalesce(name, piece) AS mapped_name, rule_id
FROM pieces LEFT JOIN winners USING (piece, color, model)
