list_min(list_transform(
    range(length(long) - length(short) + 1),
    lambda skipped: levenshtein(short, substr(long, skipped + 1, length(short)))
))
