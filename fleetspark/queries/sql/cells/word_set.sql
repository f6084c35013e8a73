list_distinct({words(regexp_replace($1, '[^\pL\pN_\pZ\t-\r\x85-]', '', 'g'))})
