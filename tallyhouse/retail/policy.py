"""Business constants and defaults shared by all jobs."""

# The date formats of the order feed, in the order they are tried. Slash dates are day-first.
DATE_FORMATS = ("yyyy/M/d", "yyyy-M-d", "d/M/yyyy", "d-MMM-yyyy")

# Lowercase Latin and Thai spellings of each province that the business serves.
PROVINCE_SPELLINGS = {
    "Chonburi": ("chonburi", "chon buri", "ชลบุรี"),
    "Bangkok": ("bangkok", "bkk", "กรุงเทพฯ"),
    "Rayong": ("rayong", "ระยอง"),
    "Chanthaburi": ("chanthaburi", "chantaburi", "จันทบุรี"),
}
PROVINCE_ALIASES = {
    spelling: province
    for province, spellings in PROVINCE_SPELLINGS.items()
    for spelling in spellings
}

# Order statuses. Sale statuses count as sales; settled statuses mean no longer pending.
SALE_STATUSES = ("paid", "completed")
PENDING = "pending"
CANCELLED = "cancelled"
SETTLED_STATUSES = (*SALE_STATUSES, CANCELLED)

# Defaults for a missing label or email, and the catalogue's placeholders for "no category".
UNKNOWN = "Unknown"
UNKNOWN_EMAIL = "unknown@example.com"
CATEGORY_PLACEHOLDERS = ("", "None")

# Reject reasons, in order of precedence.
INVALID_FIELDS = "invalid_order_fields"
UNPAID = "status_not_paid_or_completed"
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_PRODUCT = "unknown_product"
REJECT_REASONS = (INVALID_FIELDS, UNPAID, UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT)

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
