SELECT city_state, ${text_with_borough} AS rewritten FROM (${clean_localities})
