CASE WHEN regexp_full_match($1, '[0-9]+') THEN coalesce(nullif(ltrim($1, '0'), ''), '0')
     ELSE {text:$1} END
