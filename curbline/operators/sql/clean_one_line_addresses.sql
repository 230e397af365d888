-- Each free-text address with its trimmed, upper-cased text t.
SELECT pick_up_address, upper(trim(pick_up_address, ' ')) AS t FROM pickups_freetext
