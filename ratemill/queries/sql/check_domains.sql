with texts as (
    select 'setup_requests' as table_name, request_id as row_id, column_name, content
    from setup_requests unpivot include nulls (content for column_name in (currency, series_key, name, subunit_name))
    union all select 'rate_series', rate_series_id, column_name, content
    from rate_series unpivot (content for column_name in (currency, series_key, comment))
    union all select 'currencies', currency_id, column_name, content
    from currencies unpivot (content for column_name in (currency, name, subunit_name, modified_by))
    union all select 'observations', rate_daily_id, column_name, content
    from observations unpivot (content for column_name in (currency, series_key, obs_com, title, title_compl))
)
select table_name, row_id, column_name, case
    when content is null then if(column_name in ('currency', 'series_key'), 'REQUIRED', null)
    when column_name = 'currency' then if(regexp_full_match(content, '[A-Z]{3,5}'), null, 'CODE')
    when length(content) > case when column_name in ('series_key', 'modified_by') then 30
                                when column_name in ('name', 'subunit_name') then 20
                                when column_name = 'comment' then 200 else 255 end then 'WIDTH' end as rule
from texts where rule is not null
union
select 'observations', rate_daily_id, 'obs_value', 'OVERFLOW' from observations
where abs(obs_value) >= 1000000 or abs(obs_value) = 0.000001
