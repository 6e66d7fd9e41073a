select file_name, position, column_name, count(cell) as n_values, case n_values
    when count(*) filter (cell ilike 'true' or cell ilike 'false') then 'boolean'
    when count(*) filter (regexp_full_match(cell, '-?\d+(\.\d+)?')) then 'number'
    when count(moment) filter (regexp_full_match(cell, '\d{4}-\d\d-\d\d')) then 'date'
    when count(moment) filter (regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')) then 'timestamp'
    else 'text' end as column_type
from (
    select file_name, generate_subscripts(names, 1)::int as position, unnest(names) as column_name from {{csv_headers}}
)
left join {{csv_cells}} using (file_name, position)
group by file_name, position, column_name
