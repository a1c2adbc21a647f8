-- Distinct shipped SSH lines.
SELECT DISTINCT host, source_file, line_no, received_at, line FROM auth_lines
