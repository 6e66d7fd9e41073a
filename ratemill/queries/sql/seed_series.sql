from rate_series
union all
select (select coalesce(max(rate_series_id), 0) from rate_series) + row_number() over (order by request_id), currency,
       series_key, coalesce(is_active, true), timestamp '2026-02-28 18:00:00', 'etl', 'Default configuration'
from (
    from setup_requests semi join {{load_series_catalog}} using (currency) anti join rate_series using (currency)
    where length(series_key) <= 30 qualify row_number() over (partition by currency order by request_id) = 1
)
