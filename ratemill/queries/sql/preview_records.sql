select file_name, section, (row_number() over (partition by file_name, section order by line_no))::int as place,
       line_no, line
from (select *, unnest(if(occurrence > 1, ['head', 'duplicates'], ['head'])) as section from {{csv_records}})
qualify place <= 10
