with typed as materialized (
    select file_name, line_no, position, column_name, column_type,
           if(column_type = 'boolean', cell ilike 'true', null) as boolean_value,
           if(column_type = 'number', try_cast(cell as double), null) as number_value,
           if(column_type = 'date', moment::date, null) as date_value,
           if(column_type = 'timestamp', moment, null) as timestamp_value,
           if(column_type = 'text', cell, null) as text_value
    from {{typed_cells}} where line_no is not null
), spelled as (
    select file_name, line_no, string_agg(
        concat(boolean_value, if(number_value = 0, 0, number_value), date_value, timestamp_value, text_value),
        chr(10) order by position) as record
    from typed group by all
)
from typed join (
    select file_name, line_no, line_no > min(line_no) over (partition by file_name, record) as is_duplicate from spelled
) using (file_name, line_no)
