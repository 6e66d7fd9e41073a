with valued as (
    select *, case column_type when 'number' then try_cast(cell as decimal(38, 18))::text
        when 'boolean' then lower(cell) when 'text' then cell else moment::text end as content
    from {{typed_cells}}
)
select file_name, position, column_name, column_type, count(line_no) as n_rows, n_rows - count(content) as n_missing,
       n_missing / nullif(n_rows, 0) as pct_missing, count(distinct content) + least(n_missing, 1) as n_distinct
from valued group by 1, 2, 3, 4
