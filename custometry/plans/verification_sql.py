"""DuckDB SQL for the expected results of the report checks with default parameters."""

from custometry.plans.inputs_sql import rounded_ratio_sql

REPORT_FILE_ROWS = """(
    select * replace (try_strptime(right(file_name, 15), '_%Y-%m-%d.csv')::date as week_start) from report_rows
    where origin = 'file' and regexp_full_match(right(file_name, 15), '_[0-9]{4}-[0-9]{2}-[0-9]{2}[.]csv')
      and try_strptime(right(file_name, 15), '_%Y-%m-%d.csv') is not null
)"""

_FILE_CELLS = f"""(
    select *, metric_values[position_no] as metric_value
    from (select *, unnest(headers) as metric_key, generate_subscripts(headers, 1) as position_no from {REPORT_FILE_ROWS})
)"""

_WEEKLY_RATIOS = """(
    select *, lag(value) over (partition by metric_key order by week_start) as prev_value,
           value / nullif(prev_value, 0) as change
    from (select product_key as metric_key, date_trunc('week', event_ts)::date as week_start,
                 sum(billable_units)::bigint as value
          from usage_events where event_ts >= '2025-12-01' and product_key is not null group by all)
)"""

_Z_SCORE = (
    "abs(change - avg(change) over known) / nullif(stddev_pop(change) over known, 0)"
)

_DRIFT_VERDICT = f"if(prev_value is null, 'NO BASELINE', if({_Z_SCORE} > 3 + 1e-11, 'INVESTIGATE', 'OK'))"

WEEKLY_METRIC_DRIFT = f"""
select week_start, metric_key, prev_value, value, {rounded_ratio_sql("value", "prev_value", 3)} as ratio,
       {_DRIFT_VERDICT} as verdict
from {_WEEKLY_RATIOS}
window known as (partition by metric_key)
qualify week_start = '2026-05-25' and count(prev_value) over known > 0
"""

METRIC_DRIFT_REPLAY = f"""
select metric_key, week_start, value, change as ratio, count(change) over known as n_ratios,
       avg(change) over known as mean_ratio,
       if(n_ratios < 11 and prev_value is not null, 'OK', {_DRIFT_VERDICT}) as verdict
from {_WEEKLY_RATIOS}
window known as (partition by metric_key order by week_start)
"""

SILENT_DEFAULT_CHANGES = """
select *, lag(default_setting) over (partition by product_key order by week_start) as prev_setting,
       (prev_setting != default_setting) is true as changed
from (select product_key, week_start, first(model_setting order by n desc, model_setting) as default_setting,
             max(n) / sum(n) as default_share
      from (select product_key, date_trunc('week', event_ts)::date as week_start, model_setting, count(*) as n
            from usage_events where event_ts is not null and product_key is not null and model_setting is not null
            group by all)
      group by all)
"""

REPORT_EVIDENCE_GAPS = f"""
select *, case when produced and recorded then 'OK' when produced then 'NOT_RECORDED'
               when recorded then 'FILE_MISSING' else 'NEVER_PRODUCED' end as verdict
from (select code as report, monday as week_start,
             exists (select 1 from {REPORT_FILE_ROWS} f where f.report = code and f.week_start = monday) as produced,
             exists (select 1 from report_rows e
                     where origin = 'evidence' and e.report = code and e.week_start = monday) as recorded
      from (select code, unnest(generate_series(date '2025-12-01', date '2026-05-25', interval 7 day))::date as monday
            from codebooks where book = 'report'))
"""

CROSS_REPORT_CONSISTENCY = f"""
select week_start, customer_id, metric_key,
       (sum(metric_value) filter (report = 'adoption'))::decimal(28, 2) as adoption_value,
       (sum(metric_value) filter (report = 'commercial'))::decimal(28, 2) as commercial_value,
       (adoption_value - commercial_value)::decimal(28, 2) as difference
from (select * from {_FILE_CELLS}
      where report in ('adoption', 'commercial') and customer_id is not null and metric_key is not null
      qualify count(distinct report) over (partition by week_start, metric_key) = 2)
group by week_start, customer_id, metric_key
having coalesce(abs(difference) > 0.01, adoption_value is distinct from commercial_value)
"""

LATEST_REPORT_FILES = f"""
select report, week_start, file_name, customer_id, metric_key, metric_value from {_FILE_CELLS} cell
where week_start = (select max(week_start) from {REPORT_FILE_ROWS} f where f.report is not distinct from cell.report)
"""

POSITIONAL_METRIC_ALIGNMENT = f"""
select report, week_start, position_no::int as position_no, metric_keys[position_no] as metric_key, file_header, total,
       case when metric_key is null then 'UNMAPPED' when file_header is null then 'UNVERIFIABLE'
            when metric_key != file_header then 'MISMATCH' else 'OK' end as verdict
from (select report, week_start, position_no, sum(entry)::decimal(28, 2) as total
      from (select *, unnest(metric_values) as entry, generate_subscripts(metric_values, 1) as position_no
            from report_rows where origin = 'evidence' and week_start is not null)
      group by all)
left join (select report, week_start, position_no, min(metric_key) as file_header from {_FILE_CELLS} group by all)
    using (report, week_start, position_no)
left join codebooks on book = 'report' and code = report
"""

MONDAY_VERIFICATION = f"""
with gaps as ({REPORT_EVIDENCE_GAPS}), found (check_name, subject, findings) as (
    select 'evidence_present', report, count(*) filter (verdict != 'OK') from gaps group by report
    union all
    select 'metric_drift', metric_key, case verdict when 'OK' then 0 when 'INVESTIGATE' then 1 end
    from ({WEEKLY_METRIC_DRIFT})
    union all
    select 'default_change', product_key, (prev_setting != default_setting)::int
    from ({SILENT_DEFAULT_CHANGES}) where week_start = '2026-05-25'
    union all
    select 'cross_report', 'adoption/commercial',
           if(count(distinct report) = 2,
              (select count(*) from ({CROSS_REPORT_CONSISTENCY}) where week_start = '2026-05-25'), null)
    from {REPORT_FILE_ROWS} where week_start = '2026-05-25' and report in ('adoption', 'commercial')
    union all
    select 'key_mapping', report,
           if(produced and recorded,
              (select count(*) from ({POSITIONAL_METRIC_ALIGNMENT}) a
               where a.report = gaps.report and a.week_start = gaps.week_start and a.verdict != 'OK'), null)
    from gaps where week_start = '2026-05-25'
)
select *, case when findings = 0 then 'OK' when findings > 0 then 'INVESTIGATE' else 'UNVERIFIABLE' end as verdict
from found
"""
