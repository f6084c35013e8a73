WITH wordings AS (
    SELECT
        row_id, {clean(phrase)} AS phrase, {clean(component)} AS component, {clean(fault)} AS fault,
        {clean(label)} AS label, {clean(section)} AS section
    FROM complaint_phrases
), problems AS (
    SELECT
        label, section, arg_min(component, row_id) AS component, arg_min(fault, row_id) AS fault,
        list_sort(list(DISTINCT lower(phrase))) AS phrases
    FROM wordings
    WHERE columns(*) IS NOT NULL
    GROUP BY label, section
)
SELECT
    label, section, component, fault,
    CASE
        WHEN lower(section) = 'neutral' THEN part || ' ' || defect
        WHEN lower(section) = 'front' THEN part || ' Depan ' || defect
        WHEN lower(section) = 'rear' THEN part || ' Belakang ' || defect
        WHEN lower(section) IN ('rear/front', 'left/right', 'all') THEN 'Semua ' || part || ' ' || defect
        ELSE array_to_string(list_transform(string_split(label, '_'), lambda word: {capitalized(word)}), ' ')
    END AS problem_name,
    phrases
FROM (
    SELECT *, {capitalized(component)} AS part, if(lower(fault) = 'aus(twi)', 'Aus/TWI', {capitalized(fault)}) AS defect
    FROM problems
)
