($1 - avg($1) OVER ()) / coalesce(nullif(stddev_pop($1) OVER (), 0), 1)
