list_filter(list_transform(string_split($1, ','), lambda item: {trimmed(item)}), lambda item: item <> '')
