SELECT * EXCLUDE (batch_id, loaded_at) FROM tick_batches WHERE coin_id IN ('bitcoin', 'ethereum', 'solana')
