select currency, watermark, count(*) filter (status = 'MISSING_IN_TARGET') as missing_count,
       count(*) filter (status = 'VALUE_MISMATCH') as mismatch_count, min(day) as first_date, max(day) as last_date
from {{whole_audit}} join {{sync_watermark}} on day < watermark
where status in ('MISSING_IN_TARGET', 'VALUE_MISMATCH') group by all
