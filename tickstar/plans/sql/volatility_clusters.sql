-- The class is learned and is left out.
-- uses: coin_facts
SELECT coin_id,
    ln(1 + sqrt(avg(price_change_1h ^ 2))) AS move_1h, ln(1 + sqrt(avg(price_change_24h ^ 2))) AS move_24h
FROM coin_facts
WHERE price_change_1h IS NOT NULL AND price_change_24h IS NOT NULL
GROUP BY coin_id
HAVING count(*) >= 5
