select *, count(*) as row_count from (
    select 'feed' as rule, file_id as scope_id, currency, time_period as rate_date from {{parse_feed_lines}}
    union all
    select 'catalog', null, f[3], null from {{split_lines text_lines=catalog_lines}}
    where line_no > 1 and len(f) = 26 and f[3] <> ''
    union all select 'requests', null, currency, null from setup_requests where currency is not null
    union all select 'history_day', currency_id, null, valid_from::date from rate_history
) group by all having count(*) > 1
