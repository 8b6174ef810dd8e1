-- uses: trades
SELECT *, unnest([epoch_ms(event_time)::DATE::VARCHAR, 'all']) AS period
FROM trades
