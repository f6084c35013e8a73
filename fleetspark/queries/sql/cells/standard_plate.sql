nullif(rtrim(regexp_replace(
    regexp_extract(left(upper(regexp_replace($1, '[^A-Za-z0-9]', '', 'g')), 8), '^[A-Z]\d{1,4}[A-Z]{0,3}$'),
    '\d+', ' \0 '
)), '')
