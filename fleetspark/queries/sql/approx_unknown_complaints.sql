SELECT fragment, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_unknown
FROM {typed_fragments}
WHERE fragment NOT IN (SELECT unnest(phrases) FROM {complaint_dictionary})
GROUP BY fragment
QUALIFY occurrences * 500 >= total_unknown
