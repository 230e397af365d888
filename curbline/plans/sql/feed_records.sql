-- The three feeds' standard records, untrimmed, each with its raw row.
WITH raw_rows AS (${raw_feed_rows}) SELECT * FROM (${standardized_rows})
