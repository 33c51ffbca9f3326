-- Browsable rows of state Varanta on 2026-03-15, any station; DuckDB form.
SELECT * FROM ({{normalize_rows}}) WHERE state = 'Varanta' AND date = DATE '2026-03-15'
