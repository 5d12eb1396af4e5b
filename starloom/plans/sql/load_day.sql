-- The batch date of the next load.
SELECT max(batch_date) FROM user_exports
