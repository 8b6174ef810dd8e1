-- uses: streamed_trades
SELECT DISTINCT symbol, price, quantity, event_time, trade_time, trade_id, is_buyer_maker
FROM streamed_trades
