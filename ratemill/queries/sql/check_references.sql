select *, count(*) as orphan_rows from (
    select 'series_to_catalog' as rule, currency, null::bigint as currency_id
    from rate_series anti join {{load_series_catalog}} using (currency)
    union all select 'observations_to_series', currency, null from observations anti join rate_series using (currency)
    union all select 'snapshots_to_series', currency, null from tariff_snapshots anti join rate_series using (currency)
    union all select 'feed_to_series', currency, null from {{parse_feed_lines}} anti join rate_series using (currency)
    union all
    select 'history_to_currencies', null, currency_id from rate_history anti join currencies using (currency_id)
) group by all
