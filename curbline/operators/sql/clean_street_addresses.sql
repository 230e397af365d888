-- Each street of the city-state feed with its trimmed, upper-cased text t.
SELECT street_address, upper(trim(street_address, ' ')) AS t FROM pickups_citystate
