SELECT count(*) AS tracked, count(*) FILTER (is_primed) AS primed, count(*) FILTER (NOT is_primed) AS pending
FROM {tracking_status_upsert}
