CASE
    WHEN $1 ILIKE '%armada%' THEN 'B2B Repair'
    WHEN regexp_matches($1, 'talvira|kembora|dorvana|belisun|kemuvan', 'i') THEN 'Internal Repair'
    ELSE 'Official Partner'
END
