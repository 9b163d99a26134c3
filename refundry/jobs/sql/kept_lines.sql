SELECT * FROM export_lines WHERE is_kept
