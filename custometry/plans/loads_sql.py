"""DuckDB reference queries for the scheduled loads with their default parameters."""

GUARDED_ACTIVITY_LOAD = """
select account_id, count(*) as skipped_rows
from crm_activities anti join crm_accounts using (account_id)
where activity_ts >= '2024-01-01' group by all
"""

WEEKLY_HISTORY_APPEND = """
select week_start, customer_id, product_key, count(*) as request_count, sum(billable_units)::bigint as billable_units,
       run as appended_on
from (select * from (select *, date_trunc('week', event_ts)::date as week_start,
                            unnest(['2026-05-11', '2026-05-18', '2026-05-25', '2026-06-01']::date[]) as run
                     from usage_events)
      where received_at < run + interval 6 hour and week_start < run
      qualify run = min(run) over (partition by week_start))
group by all
"""

WEEKLY_REPORT_PARALLEL_RUN = f"""
with reported as ({WEEKLY_HISTORY_APPEND}),
rebuilt as (
    select date_trunc('week', event_ts)::date as week_start, customer_id, product_key, count(*) as request_count,
           sum(billable_units)::bigint as billable_units
    from usage_events group by all
)
select *, rebuilt_value - reported_value as difference
from (select a.week_start, a.customer_id, a.product_key, unnest(['request_count', 'billable_units']) as measure,
             unnest([a.request_count, a.billable_units]) as rebuilt_value,
             unnest([b.request_count, b.billable_units]) as reported_value
      from rebuilt a left join reported b on a.week_start = b.week_start
       and a.customer_id is not distinct from b.customer_id and a.product_key is not distinct from b.product_key
      where a.week_start in (select week_start from reported))
where rebuilt_value is distinct from reported_value
"""
