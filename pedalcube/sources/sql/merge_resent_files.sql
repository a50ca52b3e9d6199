-- uses: staged_merged
SELECT * FROM staged
