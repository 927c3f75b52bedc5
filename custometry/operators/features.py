"""Point-in-time features for each organisation as of a freeze date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import skew_safe_join
from custometry.functions.dates import truncate_to_day, timestamp_ntz_literal
from custometry.functions.numeric import flag, coalesce_zero

FEATURE_SCHEMA = (
    "entity_id bigint, freeze_date date, legal_form_code string, industry_group string, employee_band string, "
    "entity_age_years int, is_public_sector int, is_municipal int, is_education int, territory_id string, "
    "contact_count bigint, ever_refused int, distinct_owners bigint, never_contacted int, "
    "days_since_first_contact int, other_products_owned bigint, is_converted int"
)


@dataclass(frozen=True)
class LegalForms:
    """The register's legal form codes for the three types of public-sector entity."""

    municipal: str = "MUNI"
    education: str = "EDU"
    state: tuple[str, ...] = ("STATE",)

    @property
    def public(self) -> list[str]:
        return [self.municipal, self.education, *self.state]


PUBLIC_LEGAL_FORMS = LegalForms()


def industry_group(code: Column | str = "industry_code") -> Column:
    """Return the industry group: the first two characters of the industry code."""
    return F.substring(code, 1, 2)


def sector_group(legal_forms: LegalForms = PUBLIC_LEGAL_FORMS) -> Column:
    """Map the legal form to 'municipal', 'education' or 'state'; any other or null form is 'private'."""
    legal_form = F.col("legal_form_code")
    return (
        F.when(legal_form == legal_forms.municipal, "municipal")
        .when(legal_form == legal_forms.education, "education")
        .when(legal_form.isin(*legal_forms.state), "state")
        .otherwise("private")
    )


def add_sector_flags(
    entities: DataFrame, legal_forms: LegalForms = PUBLIC_LEGAL_FORMS
) -> DataFrame:
    """Add `industry_group` and the 0/1 flags `is_public_sector`, `is_municipal` and `is_education`."""
    legal_form = F.col("legal_form_code")
    return entities.withColumns(
        {
            "is_public_sector": flag(legal_form.isin(legal_forms.public)),
            "is_municipal": flag(legal_form == legal_forms.municipal),
            "is_education": flag(legal_form == legal_forms.education),
            "industry_group": industry_group(),
        }
    )


def filter_active_population(
    entities: DataFrame, excluded: DataFrame, freeze_date: date
) -> DataFrame:
    """Return active entities registered by the freeze date whose `entity_id` is not in `excluded`.

    Null ids in `excluded` are ignored.
    """
    active = entities.filter(
        (F.col("status_code") == "active") & (F.col("registered_on") <= freeze_date)
    )
    return active.join(excluded, "entity_id", "left_anti")


def resolve_territory(
    entities: DataFrame,
    municipalities: DataFrame,
    districts: DataFrame,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Add the `district_code` of an entity's municipality, and that district's sales `territory_id`.

    Entities without a territory are dropped unless `keep_unmapped` is set. The lookup tables are
    joined one at a time because Spark has size statistics for each, but not for their join.
    """
    enriched = entities.join(municipalities, "municipality_id", "left").join(
        districts, "district_code", "left"
    )
    return (
        enriched
        if keep_unmapped
        else enriched.filter(F.col("territory_id").isNotNull())
    )


def _summarize_contacts_as_of(
    activities: DataFrame, freeze_dates: Sequence[date]
) -> DataFrame:
    """Return a `contacts` array per entity, with one summary of prior activities per freeze date."""
    activity_ts = F.col("activity_ts")
    cutoffs = [timestamp_ntz_literal(day) for day in freeze_dates]
    per_owner = (
        activities.filter(
            F.col("account_id").isNotNull()
            & (activity_ts < timestamp_ntz_literal(max(freeze_dates)))
        )
        .groupBy(F.col("account_id").alias("entity_id"), "owning_user_id")
        .agg(
            F.min(activity_ts).alias("first_contact"),
            F.min(F.when(F.col("outcome_code") == "refused", activity_ts)).alias(
                "first_refusal"
            ),
            *(
                F.count_if(activity_ts < cutoff).alias(f"count_{i}")
                for i, cutoff in enumerate(cutoffs)
            ),
        )
    )
    first_contact = F.col("first_contact")
    summaries = [
        F.struct(
            truncate_to_day(F.min(F.when(first_contact < cutoff, first_contact))).alias(
                "first_contact_date"
            ),
            F.sum(f"count_{i}").alias("contact_count"),
            F.max(flag(F.col("first_refusal") < cutoff)).alias("ever_refused"),
            F.count(F.when(first_contact < cutoff, F.col("owning_user_id"))).alias(
                "distinct_owners"
            ),
        )
        for i, cutoff in enumerate(cutoffs)
    ]
    return per_owner.groupBy("entity_id").agg(F.array(*summaries).alias("contacts"))


def _summarize_purchases_as_of(
    order_lines: DataFrame, product_family: str, freeze_dates: Sequence[date]
) -> DataFrame:
    """Return a `purchases` array per entity, with one summary of prior confirmed orders per freeze date."""
    first_wins = get_first_wins(
        order_lines.filter(F.col("order_date") < max(freeze_dates))
    )
    is_target = F.col("product_family") == product_family
    won_on = F.col("won_on")
    summaries = [
        F.struct(
            F.count_if(~is_target & (won_on < day)).alias("other_products_owned"),
            F.max(flag(is_target & (won_on < day))).alias("is_converted"),
        )
        for day in freeze_dates
    ]
    return first_wins.groupBy("entity_id").agg(F.array(*summaries).alias("purchases"))


def filter_confirmed_orders(order_lines: DataFrame) -> DataFrame:
    """Return confirmed order lines with a non-null `entity_id` and `order_date`."""
    has_required_fields = (
        F.col("entity_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return order_lines.filter(
        (F.col("order_status") == "confirmed") & has_required_fields
    )


def get_first_wins(order_lines: DataFrame) -> DataFrame:
    """Return the earliest confirmed order date, `won_on`, per `entity_id` and `product_family`."""
    lines = filter_confirmed_orders(order_lines).filter(
        F.col("product_family").isNotNull()
    )
    return lines.groupBy("entity_id", "product_family").agg(
        F.min("order_date").alias("won_on")
    )


def pivot_win_dates(order_lines: DataFrame, families: Sequence[str]) -> DataFrame:
    """Like `get_first_wins`, but one row per entity: `won_on` is an array with a date or null per listed family."""
    family = F.col("product_family")
    dates = F.array(
        *(F.min(F.when(family == name, F.col("order_date"))) for name in families)
    )
    return (
        filter_confirmed_orders(order_lines)
        .filter(family.isin(*families))
        .groupBy("entity_id")
        .agg(dates.alias("won_on"))
    )


def get_first_confirmed_order(
    order_lines: DataFrame, product_family: str | None = None
) -> DataFrame:
    """Return the earliest confirmed order date, `converted_on`, per `entity_id`, optionally for one family."""
    lines = (
        order_lines
        if product_family is None
        else order_lines.filter(F.col("product_family") == product_family)
    )
    return (
        filter_confirmed_orders(lines)
        .groupBy("entity_id")
        .agg(F.min("order_date").alias("converted_on"))
    )


def filter_before_conversion(
    history: DataFrame, entity_col: str, event_date: Column, conversions: DataFrame
) -> DataFrame:
    """Keep rows dated before their entity's conversion date, and all rows of entities that never converted."""
    joined = skew_safe_join(
        history,
        conversions.select(F.col("entity_id").alias(entity_col), "converted_on"),
        [entity_col],
    )
    return joined.filter(
        F.col("converted_on").isNull() | (event_date < F.col("converted_on"))
    ).drop("converted_on")


def summarize_relationship_history(
    activities: DataFrame, freeze_date: date
) -> DataFrame:
    """Return each entity's first contact date, contact count, refusal flag and owner count before the freeze date."""
    return _summarize_contacts_as_of(activities, [freeze_date]).select(
        "entity_id", F.inline("contacts")
    )


def count_prior_products(
    order_lines: DataFrame, product_family: str, freeze_date: date
) -> DataFrame:
    """Count the other product families each entity ordered before the freeze date, as `other_products_owned`."""
    owned_count = F.col("purchases")[0]["other_products_owned"]
    purchases = _summarize_purchases_as_of(order_lines, product_family, [freeze_date])
    return purchases.filter(owned_count > 0).select(
        "entity_id", owned_count.alias("other_products_owned")
    )


def add_conversion_label(
    entities: DataFrame, order_lines: DataFrame, product_family: str, freeze_date: date
) -> DataFrame:
    """Add the 0/1 label `is_converted`, set if the entity has a confirmed order of the family before the freeze date."""
    buyers = get_first_confirmed_order(
        order_lines.filter(F.col("order_date") < freeze_date), product_family
    )
    labelled = entities.join(buyers, "entity_id", "left")
    return labelled.withColumn(
        "is_converted", flag(F.col("converted_on").isNotNull())
    ).drop("converted_on")


def build_features(
    population: DataFrame,
    activities: DataFrame,
    order_lines: DataFrame,
    product_family: str,
    freeze_dates: Sequence[date],
    legal_forms: LegalForms = PUBLIC_LEGAL_FORMS,
) -> DataFrame:
    """Build one `FEATURE_SCHEMA` row per freeze date and entity registered by that date.

    `population` holds register rows with their territory. Only activities and orders strictly
    before a freeze date are counted. Each history table is scanned and joined once regardless of
    the number of dates; rows are exploded only after the last shuffle.
    """
    joined = (
        add_sector_flags(population, legal_forms)
        .join(_summarize_contacts_as_of(activities, freeze_dates), "entity_id", "left")
        .join(
            _summarize_purchases_as_of(order_lines, product_family, freeze_dates),
            "entity_id",
            "left",
        )
        .select(
            "*",
            F.posexplode(F.lit(list(freeze_dates))).alias("snapshot", "freeze_date"),
        )
        .filter(F.col("registered_on") <= F.col("freeze_date"))
    )
    contacts = F.get("contacts", "snapshot")
    purchases = F.get("purchases", "snapshot")
    return joined.select(
        "entity_id",
        "freeze_date",
        "legal_form_code",
        "industry_group",
        "employee_band",
        (F.year("freeze_date") - F.col("founded_year"))
        .cast("int")
        .alias("entity_age_years"),
        "is_public_sector",
        "is_municipal",
        "is_education",
        "territory_id",
        coalesce_zero(contacts["contact_count"]).alias("contact_count"),
        coalesce_zero(contacts["ever_refused"]).alias("ever_refused"),
        coalesce_zero(contacts["distinct_owners"]).alias("distinct_owners"),
        flag(contacts["first_contact_date"].isNull()).alias("never_contacted"),
        F.datediff("freeze_date", contacts["first_contact_date"]).alias(
            "days_since_first_contact"
        ),
        coalesce_zero(purchases["other_products_owned"]).alias("other_products_owned"),
        coalesce_zero(purchases["is_converted"]).alias("is_converted"),
    )
