-- The archive with each city under its name in the street register.
SELECT * REPLACE (if(city = 'NEW YORK CITY', 'MANHATTAN', city) AS city) FROM pickup_archive
