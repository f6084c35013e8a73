upper({trimmed($1)}) IS NOT DISTINCT FROM 'GEL'
