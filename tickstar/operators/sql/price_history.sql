-- Facts that can stand in a price series.
-- uses: coin_facts
SELECT * FROM coin_facts WHERE recorded_at IS NOT NULL AND current_price > 0
