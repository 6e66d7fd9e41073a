-- Each landed file with its file date.
select *, coalesce(try_strptime(regexp_extract(file_name, '(\d{8})\.csv$', 1), '%d%m%Y'), landed_at)::date as file_date
from landing_files
