with fresh as (
    select currency_id, last_known_rate as spot, tariff_rate as tariff, try_cast(round(
        try_cast(10000000000000000000000000 // (spot::decimal(25, 12) * 1000000000000)::hugeint as decimal(22))
        * 0.0000000000001, 12) as decimal(18, 12)) as inverse
    from {{currency_tariff_rates}}
), compared as (
    select *, inverse is not null and (spot, tariff, inverse) is distinct from (spot_rate, tariff_rate, inverse_rate)
        as changed
    from currencies left join fresh using (currency_id)
)
select currency_id, currency, if(changed, spot, spot_rate) as spot_rate,
       if(changed, tariff, tariff_rate) as tariff_rate, if(changed, inverse, inverse_rate) as inverse_rate,
       if(changed, 'etl', modified_by) as modified_by,
       if(changed, timestamp '2026-02-28 18:00:00', updated_at) as updated_at, changed
from compared
