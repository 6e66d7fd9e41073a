select coalesce(min(last_rate_date)::date, date '1999-04-01') as watermark from {{currency_last_rate}}
