-- Each row of `text_lines` with its unquoted fields, null if the line isn't CSV.
select *, case when regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') then
    [if(f like '"%', replace(f[2:-2], '""', '"'), f)
     for f in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] end as f
from text_lines
