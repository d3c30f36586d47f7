-- uses: account_version_history
SELECT * EXCLUDE (version_no, valid_from_pos, valid_to_pos), valid_from_pos AS last_pos
FROM account_version_history
WHERE valid_to_pos IS NULL
