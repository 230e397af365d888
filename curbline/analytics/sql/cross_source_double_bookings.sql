WITH pickups AS (
    SELECT DISTINCT source, datetime, street_address, city
    FROM (${archive_by_register_city})
    WHERE street_address <> '' AND city <> ''
)
SELECT own.*, rival.source AS rival_source, rival.datetime AS rival_datetime
FROM pickups AS own JOIN pickups AS rival USING (street_address, city)
WHERE rival.source <> own.source
    AND rival.datetime BETWEEN own.datetime - INTERVAL 5 MINUTE AND own.datetime + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY own
    ORDER BY abs(epoch_us(rival.datetime) - epoch_us(own.datetime)), rival.datetime,
        rival.source) = 1
