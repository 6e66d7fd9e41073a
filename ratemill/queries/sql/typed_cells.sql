-- Each column's cells, or one row without a line if it has none. `converted` is null unless it is a candidate.
with all_cells as materialized {{csv_cells}}, samples as (
    select file_name, position, 5 * count(moment) >= 4 * count(*) as mostly_dates from (
        from all_cells where cell is not null
        qualify row_number() over (partition by file_name, position order by line_no) <= 200
    ) group by all
)
select file_name, position, column_name, line_no, cell, moment,
       if(t.column_type = 'text' and regexp_matches(lower(column_name), 'date|time|hour|minute'), mostly_dates, null)
           as converted,
       if(converted, 'timestamp', t.column_type) as column_type
from {{infer_column_types}} t
left join samples using (file_name, position) left join all_cells using (file_name, position)
