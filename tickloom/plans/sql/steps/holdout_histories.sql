-- uses: history_statuses
SELECT history_id, past_values
FROM history_statuses
WHERE input_status = 'ok' AND points >= 15
