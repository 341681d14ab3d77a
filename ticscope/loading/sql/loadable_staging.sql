-- uses: judged_staging
SELECT * EXCLUDE (reasons) FROM judged_staging WHERE reasons = ''
