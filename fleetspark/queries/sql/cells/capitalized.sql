upper($1[1]) || lower($1[2:])
