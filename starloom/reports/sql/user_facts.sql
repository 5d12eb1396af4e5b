-- The facts whose user version exists, with that user's id and the day of the event.
SELECT f.*, user_id, used_at::DATE AS event_day FROM fact_usage f JOIN dim_user USING (user_sk)
