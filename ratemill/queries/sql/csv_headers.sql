-- Each CSV file with its column names.
select file_name, f as names from {{split_lines text_lines=export_lines}}
where line_no = 1 and file_name like '%.csv' and f is not null
