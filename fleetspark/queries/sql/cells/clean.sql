nullif(regexp_replace({trimmed($1)}, '^(nan|none|nat)$', '', 'i'), '')
