-- An expression: the side of the cutover on which snapshot_date lies.
CASE sign(snapshot_date - DATE '2020-03-01') WHEN -1 THEN 'pre' WHEN 1 THEN 'post' END
