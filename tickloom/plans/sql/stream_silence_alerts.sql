-- uses: streamed_trades
WITH instants AS (
    SELECT symbol, event_time, count(*) AS ticks,
           event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS silence
    FROM streamed_trades
    GROUP BY symbol, event_time
), spells AS (
    SELECT *, count(*) FILTER (silence > 30000) OVER (PARTITION BY symbol ORDER BY event_time) AS spell
    FROM instants
)
SELECT symbol, epoch_ms(max(event_time) + 30000) AT TIME ZONE 'UTC' AS alert_ts,
       epoch_ms(min(event_time)) AT TIME ZONE 'UTC' AS first_tick_ts,
       epoch_ms(max(event_time)) AT TIME ZONE 'UTC' AS last_tick_ts, sum(ticks)::BIGINT AS ticks
FROM spells
GROUP BY symbol, spell
HAVING max(event_time) + 30000 <= (SELECT max(event_time) - 5000 FROM streamed_trades)
