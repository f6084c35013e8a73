FROM {with_coverage({counted_units})}
