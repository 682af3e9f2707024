"""Business labels and constants of the analyses.

Statuses and labels are compared exactly: case and spaces matter, so ``'cancelled'`` and
``'Returned '`` are neither cancelled nor returned.
"""

CANCELLED = "Cancelled"
RETURNED = "Returned"
UNKNOWN_SHIPPING = "Unknown"

# Season labels for order months.
HOLIDAY = "Holiday"
NON_HOLIDAY = "Non-Holiday"
HOLIDAY_MONTHS = (11, 12)

# Spend segment names of value tiles 1 to 4.
SPEND_SEGMENTS = ("Top 25% (VIP)", "High Value", "Mid Value", "Low/No Value")

# Lifecycle statuses, in the order the rules are tried.
NEVER_PURCHASED = "Never Purchased"
CHURNED = "Churned"
AT_RISK = "At Risk"
ACTIVE = "Active"
LIFECYCLE_ORDER = (NEVER_PURCHASED, CHURNED, AT_RISK, ACTIVE)

# Loyalty tiers a top spender should not sit on, and the mismatch labels.
LOW_TIERS = ("Bronze", "Silver")
UNDER_TIERED = "Under-tiered VIP"
TIER_OK = "Tier OK"

# Discount band edges in percentage points; the band labels are derived from them.
DISCOUNT_EDGES = (10, 20)

FREE_SHIPPING_THRESHOLD = 75
RETENTION_DAYS = 90
AT_RISK_DAYS = 90
CHURN_DAYS = 180

# Reporting date of the customer value analysis.
AS_OF = "2025-12-31"

# Valid values of the order feed, used by order validation.
PRODUCT_CATEGORIES = (
    "Electronics",
    "Apparel",
    "Home and Garden",
    "Sports",
    "Beauty",
    "Toys and Games",
    "Books",
    "Pet Supplies",
    "Grocery",
    "Office",
)
ORDER_STATUSES = ("Delivered", "Shipped", "Processing", "Returned", "Cancelled")
# Status changes may also say that a return was asked for.
CHANGE_STATUSES = (*ORDER_STATUSES, "Return Requested")
SHIPPING_METHODS = ("Standard", "Express", "Next-Day", "Store Pickup")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Apple Pay", "Google Pay", "Gift Card")

# Loyalty tiers, low to high.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")


def discount_band_labels(edges=DISCOUNT_EDGES):
    """Band labels for two edges: none, up to the first, up to the second, above."""
    low, high = edges
    return (
        "No Discount",
        f"Low (1-{low}%)",
        f"Medium ({low + 1}-{high}%)",
        f"High ({high + 1}%+)",
    )
