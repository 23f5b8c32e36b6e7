-- An expression: the keys of the three series in which a unit counts.
[{level: 'Sub ICB', org_name: leaf_name, org_code: leaf_code, mid_name: mid_name, top_name: NULL},
 {level: 'ICB', org_name: mid_name, org_code: mid_code, mid_name: mid_name, top_name: top_name},
 {level: 'Region', org_name: top_name, org_code: top_code, mid_name: NULL, top_name: top_name}]
