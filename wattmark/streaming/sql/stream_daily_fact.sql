-- uses: gold_daily_fact
SELECT * FROM gold_daily_fact
