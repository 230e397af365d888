-- Each street of the fielded feed with its trimmed, upper-cased text t.
SELECT street, upper(trim(street, ' ')) AS t FROM pickups_fielded
