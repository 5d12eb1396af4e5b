-- Everything but the keys, which are free to choose.
SELECT user_id, min(batch_date) AS first_batch
FROM user_exports ANTI JOIN dim_user USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
