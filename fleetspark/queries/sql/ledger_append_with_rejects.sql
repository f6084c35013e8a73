SELECT row_id, reject_column IS NULL AS loaded, reject_column, if(loaded, price, NULL)::DECIMAL(15, 2) AS final_price
FROM {with_reject_column(part_usage)}
