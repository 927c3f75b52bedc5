"""DuckDB subqueries shared by the reference queries of several jobs."""

TERRITORIES = """(
    select town.code as municipality_id, town.code_value as district_code, district.code_value as territory_id
    from codebooks town
    left join codebooks district on district.book = 'district' and district.code = town.code_value
    where town.book = 'municipality'
)"""

WINS = """(
    select entity_id, product_family, min(order_date) as won_on
    from order_lines
    where order_status = 'confirmed' and entity_id is not null and product_family is not null
      and order_date is not null
    group by all
)"""

CONVERSION_EVIDENCE = """(
    select entity_id, product_family, source_channel,
           case source_channel when 'renewals' then first_order_date when 'contracts' then contract_start_date
                when 'selfservice' then order_date else activation_date end as shown_on,
           case source_channel when 'renewals' then order_status = 'confirmed'
                when 'contracts' then contract_status != 'cancelled'
                when 'selfservice' then payment_status = 'paid' else true end
               and shown_on between '1995-01-01' and '2026-06-01' as credible
    from order_lines
    where entity_id is not null and source_channel in ('renewals', 'contracts', 'selfservice', 'partner')
)"""

FLAGSHIP_CONVERSIONS = f"""(
    select entity_id, min(shown_on) as converted_on from {CONVERSION_EVIDENCE} where product_family = 'flagship' group by all
)"""

BINDING_CONTRACTS = "(select * from crm_contracts where contract_status in ('active', 'confirmed') and customer_id is not null)"

VALID_SCORES = "(select * from legacy_scores where propensity_score between 0 and 1 and not isnan(propensity_score))"


def active_contracts_sql(as_of: str) -> str:
    """Return a subquery for the binding contracts in force on `as_of`."""
    return f"(select * from {BINDING_CONTRACTS} where valid_from <= '{as_of}' and coalesce(valid_to > '{as_of}', true))"


def population_sql(freeze_date: str) -> str:
    """Return a subquery for the register entities in the addressable market, with their territory."""
    return f"""(
        select * from register_entities join {TERRITORIES} using (municipality_id)
        where status_code = 'active' and registered_on <= '{freeze_date}' and territory_id is not null
          and entity_id not in (select account_id from crm_accounts where is_excluded)
    )"""


def labelled_population_sql(freeze_date: str, product_family: str) -> str:
    """Return the population subquery with a `bought` label: 1 for a confirmed order of the family before the freeze date."""
    return f"""(
        select *, (entity_id in (
            select entity_id from {WINS} where product_family = '{product_family}' and won_on < '{freeze_date}'))::int as bought
        from {population_sql(freeze_date)}
    )"""


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for a ratio of counts or amounts, rounded half away from zero without floating-point error."""
    scaled_num, scaled_den = (
        f"(({operand})::decimal(34, 2) * 100)::hugeint"
        for operand in (numerator, denominator)
    )
    scaled_quotient = (
        f"abs({scaled_num}) * {10 ** (digits + 1)} // nullif(abs({scaled_den}), 0)"
    )
    return f"(sign({scaled_num}) * sign({scaled_den}) * (({scaled_quotient} + 5) // 10) / {10**digits})"
