-- Each locality of the city-state feed with its trimmed, upper-cased text t.
SELECT street_address, city_state, upper(trim(city_state, ' ')) AS t FROM pickups_citystate
