-- uses: judged_staging
SELECT * FROM judged_staging WHERE reasons <> ''
