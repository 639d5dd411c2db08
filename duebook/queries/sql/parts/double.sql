CAST(CAST($1 AS VARCHAR) AS DOUBLE)
