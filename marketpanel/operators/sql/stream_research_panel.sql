WITH merged AS ({stream_ingest_bars}), bar_store AS (SELECT * FROM merged)
SELECT * FROM ({research_panel})
