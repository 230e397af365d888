SELECT city_state, if(right(state, 2) IN ('LI', 'WE'), 'NY', state) AS state
FROM (${split_city_state})
