-- The waiting lines, cut at their separators.
SELECT *, if(field_separator = '', [raw_line], string_split(raw_line, field_separator)) AS texts
FROM import_lines
