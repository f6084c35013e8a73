regexp_extract_all($1, '[^\pZ\t-\r\x85]+')
