-- Once every row has arrived, the table holds the historical features.
-- uses: historical_features
SELECT * FROM historical_features
