-- The history after syncing the days of `sync_span` (first_day, last_day). New rows have no id.
with merge_span as (
    select min(time_period) as first_day, max(time_period) as last_day from observations
    where not exists (from rate_history)
    union all
    from sync_span semi join (from {{whole_audit}} where status <> 'OK') on day between first_day and last_day
)
from {{merged_history}}
