"""DuckDB SQL for the expected results of the status codebook jobs with default parameters."""

from itertools import combinations

from custometry.plans.inputs_sql import rounded_ratio_sql

_STATUS_TYPES = "(select code as status_type_id, code_value as status_type_name from codebooks where book = 'status_type')"

_STATUS_RECORDS = "(select *, (coalesce(valid_to, date '2026-06-01') - valid_from)::int as days from account_statuses)"


def _behaviour_profile_sql(condition: str) -> str:
    return f"""(
        select status_type_id, count(*) as record_count,
               first(applied_by_role order by same_role desc, applied_by_role) as dominant_role,
               first(team order by same_team desc, team) as dominant_team,
               quantile_cont(days, 0.5) as median_days, quantile_cont(days, 0.9) as p90_days,
               case when median_days > 365 then 'long_term_assignment' when median_days > 30 then 'reservation'
                    when median_days <= 30 then 'short_hold' end as duration_tier
        from (select *, count(applied_by_role) over (partition by status_type_id, applied_by_role) as same_role,
                     count(team) over (partition by status_type_id, team) as same_team
              from {_STATUS_RECORDS} where {condition})
        group by status_type_id
    )"""


STATUS_TYPE_PROFILE = f"""
with used as (select * from {_behaviour_profile_sql("valid_from >= '2018-01-01'")} join {_STATUS_TYPES} using (status_type_id))
select status_type_id, status_type_name, record_count, dominant_role, median_days, p90_days,
       {rounded_ratio_sql("100 * record_count", "everything", 2)} as pct_of_all,
       {rounded_ratio_sql("100 * as_common", "everything", 2)} as cumulative_pct, duration_tier
from (select *, (select sum(record_count) from used) as everything,
             (select sum(record_count) from used other where other.record_count >= this.record_count) as as_common
      from used this)
"""

CODEBOOK_REDESIGN = f"""
select status_type_id, coalesce(record_count, 0) as record_count, dominant_role, dominant_team, duration_tier,
       coalesce(if(listed, dominant_role || '/' || dominant_team || '/' || duration_tier, null), 'UNMAPPED')
           as new_class
from {_behaviour_profile_sql("true")} full join (select *, true as listed from {_STATUS_TYPES}) using (status_type_id)
"""

STATUS_USAGE_CONCENTRATION = f"""
select count(*) as n_types, coalesce(sum(n), 0)::bigint as n_records, count(*) filter (n = 0) as never_used,
       count(*) filter (n > 0 and recent = 0) as dormant_types,
       (2 * sum(place * n) - (n_types + 1) * n_records) / nullif(n_types * n_records, 0) as gini,
       count(*) filter (5 * up_to_here > everything) as types_for_80_pct
from (select *, row_number() over rising as place, sum(n) over rising as up_to_here, sum(n) over () as everything
      from (select status_type_id, count(status_id) as n, count(*) filter (valid_from >= '2024-06-01') as recent
            from {_STATUS_TYPES} left join account_statuses using (status_type_id) group by all)
      window rising as (order by n, status_type_id))
"""

DORMANT_STATUS_TYPES = f"""
select status_type_id, status_type_name, max(valid_from) as last_used, count(status_id) as n_uses,
       (date '2026-06-01' - last_used)::int as days_idle
from {_STATUS_TYPES} left join account_statuses using (status_type_id)
group by status_type_id, status_type_name having coalesce(last_used < '2024-06-01', true)
"""

STATUS_DURATION_TERTILES = f"""
with cut as (
    select *, round(quantile_cont(days, 1 / 3) over (), 9) as low, round(quantile_cont(days, 2 / 3) over (), 9) as high
    from {_STATUS_RECORDS} where days is not null
)
select 1 + (days > low)::int + (days > high)::int as tier, [any_value(low), any_value(high)][tier] as upper_cut,
       count(*) as record_count, count(*) filter (valid_to is null) as open_records,
       min(days) as min_days, max(days) as max_days, avg(days) as mean_days
from cut group by tier
"""


def _independence_test_sql(a: str, b: str) -> str:
    return f"""(
        select '{a}' as dimension_a, '{b}' as dimension_b, count(*) as n,
               if(n = 0, 0, (count(distinct {a}) - 1) * (count(distinct {b}) - 1)) as dof,
               if(dof > 0, greatest(n * (fsum(alike / (in_row * in_column)) - 1), 0), null) as chi_square,
               sqrt(chi_square / (n * (least(count(distinct {a}), count(distinct {b})) - 1))) as cramers_v
        from (select *, count(*) over (partition by {a}, {b}) as alike, count(*) over (partition by {a}) as in_row,
                     count(*) over (partition by {b}) as in_column
              from account_statuses where {a} is not null and {b} is not null)
    )"""


_DIMENSIONS = ["account_type", "applied_by_role", "outcome", "sales_stage", "team"]

STATUS_DIMENSION_INDEPENDENCE = " union all ".join(
    _independence_test_sql(a, b) for a, b in combinations(_DIMENSIONS, 2)
)

STATUS_CLASS_STABILITY = f"""
with classed as (
    select [a.dominant_role, a.dominant_team, a.duration_tier] as early,
           [b.dominant_role, b.dominant_team, b.duration_tier] as late
    from {_behaviour_profile_sql("valid_from < '2023-01-01'")} a
    join {_behaviour_profile_sql("valid_from >= '2023-01-01'")} b using (status_type_id)
    semi join {_STATUS_TYPES} using (status_type_id)
), peers as (
    select *, count(*) over (partition by early) - 1 as then_peers, count(*) over (partition by late) - 1 as now_peers,
           count(*) over (partition by early, late) - 1 as lasting_peers, count(*) over () - 1 as rest
    from classed
)
select count(*) as n_types, count(distinct early) as classes_early, count(distinct late) as classes_late,
       count(*) filter (early is distinct from late) as changed_types,
       (sum(lasting_peers) * sum(rest) - sum(then_peers) * sum(now_peers))
           / nullif(sum(then_peers + now_peers) * sum(rest) / 2 - sum(then_peers) * sum(now_peers), 0) as adjusted_rand
from peers
"""
