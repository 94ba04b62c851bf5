-- uses: screened_rows star_tables
SELECT * FROM facts
