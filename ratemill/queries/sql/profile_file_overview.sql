select file_name, len(names)::int as n_cols, count(occurrence) as n_rows,
       count(*) filter (line_no > 1 and occurrence is null) as n_skipped,
       count(*) filter (occurrence > 1) as n_duplicates, n_duplicates > 0 as has_duplicates,
       sum(strlen(l.line) + 1) / 1048576 as size_mib
from {{csv_headers}} join export_lines l using (file_name) left join {{csv_records}} using (file_name, line_no)
group by 1, 2
