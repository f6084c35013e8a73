SELECT log_id, odometer FROM {with_normalized_odometer(part_logs)}
