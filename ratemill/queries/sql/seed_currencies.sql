select * exclude (parity, updated_at) from currencies
union all
select (select coalesce(max(currency_id), 0) from currencies) + row_number() over (order by request_id), currency, name,
       subunit_name, spot_rate, tariff_rate, inverse_rate, 2::smallint, coalesce(is_active, true), currency = 'EUR',
       'etl', timestamp '2026-02-28 18:00:00'
from (
    from setup_requests anti join currencies using (currency)
    where length(currency) <= 5 and coalesce(length(name), 0) <= 20 and coalesce(length(subunit_name), 0) <= 20
    qualify row_number() over (partition by currency order by request_id) = 1
)
