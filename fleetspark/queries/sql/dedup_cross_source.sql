SELECT source_system, row_id, kept, kept_source, kept_row_id, group_size FROM {with_kept_line({sheet_lines})}
