{iso_time(regexp_replace(regexp_replace({dated_text($1)}, '^(\d\d?)[/-](\d\d?)[/-](\d+)', '\3-\2-\1'), '^0000', ''))}
