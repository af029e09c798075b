-- uses: loaded_lines
SELECT * FROM loaded_lines WHERE recency = 1
