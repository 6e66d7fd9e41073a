-- The tariff at every one of the `points` (id, moment, units), in whole units of the last decimal.
select *, case when n90 >= 60 then 90 when n60 >= 39 then 60 when n30 >= 20 then 30 else 0 end as window_days,
       case window_days when 90 then mean90 when 60 then mean60 when 30 then mean30 else units end as tariff,
       if(window_days = 0, 'LAST_KNOWN', 'STABLE_' || window_days || 'D') as tariff_source
from (
    select id, a.moment, a.units, count(*) as n90, sum(p.units) // n90 as mean90,
           count(*) filter (p.moment > a.moment - interval 60 days) as n60,
           sum(p.units) filter (p.moment > a.moment - interval 60 days) // n60 as mean60,
           count(*) filter (p.moment > a.moment - interval 30 days) as n30,
           sum(p.units) filter (p.moment > a.moment - interval 30 days) // n30 as mean30
    from points a join points p using (id)
    where p.moment <= a.moment and p.moment > a.moment - interval 90 days
    group by id, a.moment, a.units
)
