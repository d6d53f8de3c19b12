-- uses: accepted_lines
SELECT * FROM accepted_lines
