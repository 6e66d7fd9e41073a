select f[3] as currency, f[1] as series_key, f[23] as title, f[24] as title_compl
from {{split_lines text_lines=catalog_lines}}
where line_no > 1 and len(f) = 26 and regexp_full_match(f[3], '[A-Z]{3,5}') and length(f[1]) between 1 and 30
  and length(f[23]) between 1 and 200 and length(f[24]) between 1 and 300
qualify row_number() over (partition by f[3] order by catalog_id, line_no) = 1
