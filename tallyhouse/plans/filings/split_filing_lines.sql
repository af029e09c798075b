SELECT *, [
    nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)
] AS f
FROM filing_lines
