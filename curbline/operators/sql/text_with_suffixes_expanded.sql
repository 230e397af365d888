-- Expression: t with the city-state feed's short forms expanded. A rule is guard|find|new.
list_reduce(
    [t, '%HY|HY|HWY', '%BL|BL|BLVD', '%|PZ|PLZ'],
    lambda s, r: if(
        s LIKE split_part(r, '|', 1), replace(s, split_part(r, '|', 2), split_part(r, '|', 3)), s))
