regexp_replace(lower($1), '[^a-z0-9,\pZ\t-\r\x85]', '', 'g')
