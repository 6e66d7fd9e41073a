select run_mode, currency, series_key, start_period, end_period,
       'https://rates.example/data/EXR/' || series_key[5:] || '?startPeriod=' || start_period || '&endPeriod='
           || end_period || '&format=csvdata' as url,
       'data_' || currency || '_to_eur_daily_28022026.csv' as file_name
from (
    select *, unnest(['default', 'replay']) as run_mode, unnest([date '1999-04-01', date '2025-01-01']) as start_period,
           unnest([date '2026-02-28', date '2025-12-31']) as end_period
    from {{active_series}}
)
