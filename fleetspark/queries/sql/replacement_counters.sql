SELECT log_id, delivery_date, age_known, age_months, year_cycle, total_no, yearly_no FROM {counted_units}
