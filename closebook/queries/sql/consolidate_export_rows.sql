SELECT * FROM best_export_lines
