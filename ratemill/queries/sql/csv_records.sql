-- Each record with its cells, a missing one as the empty text, and how often it has occurred so far.
select file_name, line_no, line, [if(trim(v, ' ') = 'NA', '', trim(v, ' ')) for v in f] as cells,
       min(line_no) over copies as first_line_no, row_number() over copies as occurrence
from {{split_lines text_lines=export_lines}} join {{csv_headers}} using (file_name)
where line_no > 1 and len(f) = len(names)
window copies as (partition by file_name, cells order by line_no)
