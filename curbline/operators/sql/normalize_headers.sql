SELECT
    file_name AS FILE_NAME, received_at AS RECEIVED_AT, pickup_date AS PICKUP_DATE,
    pickup_time AS PICKUP_TIME, street_address AS STREET_ADDRESS, city_state AS CITY_STATE
FROM pickups_citystate
