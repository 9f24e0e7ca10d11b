SELECT asset, ts_open, open, high, low, close, volume, volume_usd, ret_1bar, ret_3bar, ret_6bar, ret_12bar, log_volume, price_momentum_1, price_momentum_6, realized_vol_6, bar_range, post_count, sentiment_mean, sentiment_weighted, sentiment_velocity_1, sentiment_velocity_3, sentiment_velocity_6, sentiment_accel_1, bull_ratio, bear_ratio, controversy_score, has_price, has_sentiment, sentiment_quality, updated_at FROM panel_state
WHERE has_price = true AND has_sentiment = true AND sentiment_quality = 'high'
