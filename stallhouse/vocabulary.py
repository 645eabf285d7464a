"""Domain constants and allowed values for the marketplace."""

# Allowed values in the silver layer. Comparisons ignore case and trailing spaces.
CATEGORIES = ("Electronics", "Home", "Clothing", "Books", "Beauty")
SELLER_STATUSES = ("active", "pending", "suspended")
ORDER_STATUSES = ("PLACED", "SHIPPED", "CANCELLED", "RETURNED")
EVENT_TYPES = ("view_page", "add_to_cart", "checkout_start")

# Action types recorded in the erasure log.
ERASED_ON_REQUEST = "DROIT_OUBLI"
ERASED_AS_INACTIVE = "PURGE_INACTIVE_CUSTOMER"

# Customer PII columns that are set to null on erasure.
PERSONAL_COLUMNS = ("name", "email", "address", "city", "country")

# Principals with access to every seller's rows.
ADMINISTRATORS = ("sqladmin",)

# Primary key of the order fact table at each grain: one row per order, or per order and product.
ORDER_KEYS = {"order": ("order_id",), "line": ("order_id", "product_id")}
