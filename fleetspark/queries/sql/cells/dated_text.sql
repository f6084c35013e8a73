regexp_extract({clean($1)}, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}).*$')
