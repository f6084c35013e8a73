SELECT log_id, customer_category, warranty_coverage FROM {decided_units}
