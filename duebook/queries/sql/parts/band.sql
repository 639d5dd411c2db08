CASE WHEN $1 = 0 THEN 'AL DIA'
     WHEN $1 < 540 THEN 'MENOS ' || list_min([b FOR b IN [30, 60, 90, 120, 180, 360, 540] IF $1 < b])
     ELSE 'MAS DE 540' END
