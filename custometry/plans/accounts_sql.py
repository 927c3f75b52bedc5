"""DuckDB reference queries for the account jobs with default parameters."""

_NORMALIZED_REGISTRATION_NO = "nullif(ltrim(trim(registration_no, ' '), '0'), '')"

REGISTER_CRM_LINK = f"""
select entity_id, account_id, coalesce(merged, 0) as merged_accounts,
       spelled = upper(trim(entity_name, ' ')) as name_matches
from (select *, {_NORMALIZED_REGISTRATION_NO} as digits from register_entities)
left join (select {_NORMALIZED_REGISTRATION_NO} as digits, upper(trim(account_name, ' ')) as spelled,
                  min(account_id) as account_id, count(*) as merged
           from crm_accounts group by all) using (digits)
"""

DUPLICATE_ACCOUNT_GROUPS = f"""
with recursive marks as (
    select account_id, unnest(['number ' || {_NORMALIZED_REGISTRATION_NO}, 'name ' || nullif(upper(trim(account_name, ' ')), '')]) as mark
    from crm_accounts
), steps as (
    select distinct a.mark as here, b.mark as there from marks a join marks b using (account_id)
), reached (mark, origin) as (
    select mark, min(account_id) from marks where mark is not null group by mark
    union
    select there, origin from reached join steps on here = mark
)
select *, count(*) over (partition by group_id) as group_size, account_id = group_id as is_survivor
from (select account_id, least(account_id, min(origin)) as group_id
      from marks left join reached using (mark) group by account_id)
"""

STALE_CUSTOMER_FLAG_AUDIT = """
select customer_segment, count(*) as n_accounts,
       count(*) filter (is_customer and not buys) as flagged_not_buyer,
       count(*) filter (buys and not is_customer) as buyer_not_flagged,
       count(*) filter (is_customer is null) as flag_missing,
       (flagged_not_buyer + buyer_not_flagged + flag_missing) / n_accounts as mismatch_rate
from (select *, exists (select 1 from order_lines where entity_id = account_id and order_status = 'confirmed'
                                                    and order_date <= '2026-06-01') as buys
      from crm_accounts)
group by customer_segment
"""
