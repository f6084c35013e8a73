"""Business categories for customers, workshops and warranty outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.config import CustomerConfig, SiteConfig
from fleetspark.functions.text import ColumnOrName, clean, label_by_keyword, trim

PARTNER_USER = "PARTNER_USER"
DIRECT_USER = "DIRECT_USER"

PACKAGE_SERVICE = "PACKAGE_SERVICE"
# The ledger uses WARRANT and service items use WARRANTY; the catalog contains both.
WARRANT = "WARRANT"
WARRANTY = "WARRANTY"
INSURANCE = "INSURANCE"
NOT_COVERED = "NOT_COVERED"
NO_DELIVERY_DATE = "INVALID_WARRANTY (NO_DELIVERY_DATE)"

PARTNER_HUB = "B2B Repair"
OWN_WORKSHOP = "Internal Repair"
OUTSIDE_WORKSHOP = "Official Partner"

UNKNOWN = "UNKNOWN"


def is_fleet_partner(customer_type: ColumnOrName, config: CustomerConfig) -> Column:
    return _has_customer_type(customer_type, config.partner_type)


def classify_ledger_customer(
    customer_type: ColumnOrName, config: CustomerConfig
) -> Column:
    """Classify a ledger customer: only the fleet partner's riders are partner users."""
    return F.when(is_fleet_partner(customer_type, config), PARTNER_USER).otherwise(
        DIRECT_USER
    )


def classify_work_order_customer(
    customer_type: ColumnOrName, config: CustomerConfig
) -> Column:
    """Classify a work order customer: anyone who does not rent directly is a partner user."""
    return F.when(
        _has_customer_type(customer_type, config.direct_type), DIRECT_USER
    ).otherwise(PARTNER_USER)


def partner_name(customer_type: ColumnOrName, config: CustomerConfig) -> Column:
    """Return the partner company name for a rental channel, or null for direct rentals."""
    return F.when(is_fleet_partner(customer_type, config), config.partner_name).when(
        ~_has_customer_type(customer_type, config.direct_type), clean(customer_type)
    )


def location_category(location: ColumnOrName, config: SiteConfig) -> Column:
    """Classify a location as the partner hub, an internal workshop or an external workshop."""
    keyword_labels = {config.partner_hub: PARTNER_HUB} | dict.fromkeys(
        config.own, OWN_WORKSHOP
    )
    return label_by_keyword(location, keyword_labels, OUTSIDE_WORKSHOP)


def _has_customer_type(customer_type: ColumnOrName, expected_type: str) -> Column:
    return F.upper(trim(customer_type)).eqNullSafe(expected_type.upper())
