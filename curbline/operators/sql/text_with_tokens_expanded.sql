-- Expression: t with the fielded feed's short forms expanded. A rule is guard|find|new.
list_reduce(
    [t, 'CORP %|CORP |CORPORAL ', '% HY| HY| HWY', '% BL| BL| BLVD'],
    lambda s, r: if(
        s LIKE split_part(r, '|', 1), replace(s, split_part(r, '|', 2), split_part(r, '|', 3)), s))
